WITH per_load AS (
    FROM ranked_patient_records QUALIFY recency = min(recency) OVER (PARTITION BY patient_id, _loaded_at)
),
moves AS (
    FROM per_load
    QUALIFY [state, postcode] IS DISTINCT FROM lag([state, postcode]) OVER (PARTITION BY patient_id ORDER BY _loaded_at)
)
SELECT
    patient_id, _loaded_at AS valid_from,
    lead(_loaded_at) OVER (PARTITION BY patient_id ORDER BY _loaded_at) AS valid_to,
    valid_to IS NULL AS is_current, state, postcode
FROM moves
