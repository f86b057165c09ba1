SELECT
    if(was.dose_key IS NULL, 'insert', 'update') AS change,
    dose.* EXCLUDE (dose_key),
    was.vaccination_id AS previous_vaccination_id,
    was.provider_id AS previous_provider_id,
    was.nip_funded AS previous_nip_funded
FROM (FROM delivered.keyed_doses EXCEPT FROM keyed_doses) AS dose
LEFT JOIN keyed_doses AS was ON dose.dose_key IS NOT DISTINCT FROM was.dose_key
