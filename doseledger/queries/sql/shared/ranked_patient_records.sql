SELECT
    r.patient_id,
    r.medicare_number,
    title_case(r.first_name) AS first_name,
    title_case(r.last_name) AS last_name,
    trim(r.first_name, ' ') || ' ' || trim(r.last_name, ' ') AS full_name,
    parsed_date(r.date_of_birth) AS date_of_birth,
    parsed_date(r.date_of_birth) IS NULL AS dob_parse_failed,
    upper(trim(r.gender, ' ')) AS gender,
    if(trim(r.indigenous_status, ' ') <> '', trim(r.indigenous_status, ' '), 'Not Stated') AS indigenous_status,
    (r.indigenous_status IN ('Aboriginal', 'Torres Strait Islander', 'Both')) IS TRUE AS is_indigenous,
    upper(trim(r.state, ' ')) AS state,
    trim(r.postcode, ' ') AS postcode,
    trim(r.address_line1, ' ') AS address_line1,
    title_case(r.suburb) AS suburb,
    trim(r.phone, ' ') AS phone,
    lower(trim(r.email, ' ')) AS email,
    r._loaded_at,
    r._source_file,
    row_number() OVER (PARTITION BY r.patient_id ORDER BY r._loaded_at DESC, r) AS recency
FROM raw_patients AS r
WHERE r.patient_id IS NOT NULL
