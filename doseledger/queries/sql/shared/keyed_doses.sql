SELECT
    r.vaccination_id,
    r.patient_id,
    r.provider_id,
    title_case(r.vaccine_brand) AS vaccine_brand,
    trim(r.antigen, ' ') AS antigen,
    CASE WHEN regexp_full_match(r.dose_number, ' *[+-]?(\d+\.?\d*|\.\d+) *')
        THEN try_cast(round(try_cast(r.dose_number AS DECIMAL(38, 18))) AS BIGINT) END AS dose_number,
    upper(trim(r.batch_number, ' ')) AS batch_number,
    r.given_on AS administration_date,
    r.given_on IS NULL AS admin_date_parse_failed,
    r.reported_on AS reporting_date,
    r.reported_on - r.given_on AS reporting_lag_days,
    title_case(r.administration_site) AS administration_site,
    title_case(r.route) AS route,
    upper(trim(r.nip_funded, ' ')) AS nip_funded,
    upper(trim(r.school_program, ' ')) AS school_program,
    nullif(trim(r.vial_serial_number, ' '), '') AS vial_serial_number,
    r._loaded_at,
    r._source_file,
    (r.patient_id, r.antigen, r.dose_number, r.given_on) AS dose_key
FROM ranked_dose_reports AS r
WHERE r.recency = 1
