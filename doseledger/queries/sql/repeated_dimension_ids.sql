WITH records AS (
    SELECT 'patient' AS entity, patient_id AS entity_id, state FROM silver_patients
    UNION ALL SELECT 'provider', provider_id, state FROM silver_providers
),
repeated AS (
    SELECT entity, entity_id, count(*) AS versions, count(DISTINCT state) AS states
    FROM records
    GROUP BY ALL
    HAVING versions > 1
),
uses AS (
    SELECT unnest(['patient', 'provider']) AS entity, unnest([patient_id, provider_id]) AS entity_id, vaccination_id
    FROM vaccination_events
)
SELECT
    entity, entity_id, versions, states,
    count(vaccination_id) AS event_rows,
    count(vaccination_id) * (versions - 1) // versions AS surplus_event_rows
FROM repeated LEFT JOIN uses USING (entity, entity_id)
GROUP BY entity, entity_id, versions, states
