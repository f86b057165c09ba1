SELECT
    r.*,
    parsed_date(r.administration_date) AS given_on,
    parsed_date(r.reporting_date) AS reported_on,
    row_number() OVER (
        PARTITION BY r.patient_id, r.antigen, r.dose_number, given_on ORDER BY r._loaded_at DESC, r
    ) AS recency
FROM raw_vaccinations AS r
WHERE r.vaccination_id IS NOT NULL AND r.patient_id IS NOT NULL
