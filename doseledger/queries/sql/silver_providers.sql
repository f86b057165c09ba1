SELECT
    r.provider_id,
    upper(trim(r.provider_number, ' ')) AS provider_number,
    title_case(r.provider_type) AS provider_type,
    title_case(r.practice_name) AS practice_name,
    title_case(r.provider_first_name) AS provider_first_name,
    title_case(r.provider_last_name) AS provider_last_name,
    trim(r.provider_first_name, ' ') || ' ' || trim(r.provider_last_name, ' ') AS provider_full_name,
    upper(trim(r.state, ' ')) AS state,
    trim(r.postcode, ' ') AS postcode,
    trim(r.phone, ' ') AS phone,
    r._loaded_at,
    r._source_file
FROM raw_providers AS r
WHERE r.provider_id IS NOT NULL
