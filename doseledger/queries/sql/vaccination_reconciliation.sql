WITH fates AS (
    SELECT
        _loaded_at,
        CASE
            WHEN recency > 1 THEN 'superseded'
            WHEN given_on IS NULL THEN 'bad_date'
            WHEN patient_rows IS NULL THEN 'unknown_patient'
            WHEN provider_rows IS NULL THEN 'unknown_provider'
            ELSE 'accepted'
        END AS fate,
        patient_rows * provider_rows AS events
    FROM ranked_dose_reports
    LEFT JOIN (SELECT patient_id, count(*) AS patient_rows FROM raw_patients GROUP BY ALL) USING (patient_id)
    LEFT JOIN (SELECT provider_id, count(*) AS provider_rows FROM raw_providers GROUP BY ALL) USING (provider_id)
    UNION ALL
    SELECT _loaded_at, 'missing_id', NULL FROM raw_vaccinations WHERE vaccination_id IS NULL OR patient_id IS NULL
)
SELECT
    _loaded_at,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'missing_id') AS missing_id,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'bad_date') AS bad_date,
    count(*) FILTER (fate = 'unknown_patient') AS unknown_patient,
    count(*) FILTER (fate = 'unknown_provider') AS unknown_provider,
    count(*) FILTER (fate = 'accepted') AS accepted,
    sum(if(fate = 'accepted', events, 0))::BIGINT AS event_rows
FROM fates
GROUP BY ALL
