SELECT nullif(COLUMNS(* EXCLUDE (_loaded_at, _source_file)), '') FROM raw_patients
