SELECT * EXCLUDE (dose_key) FROM keyed_doses
