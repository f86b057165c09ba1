WITH periods AS (
    SELECT
        *, valid_from = min(valid_from) OVER patient AS is_first,
        first(state ORDER BY valid_from DESC) OVER patient AS current_state
    FROM patient_address_history
    WINDOW patient AS (PARTITION BY patient_id)
)
SELECT
    year(administration_date) AS year, state, count(*) AS doses, count(DISTINCT patient_id) AS patients,
    count(*) FILTER (state IS DISTINCT FROM current_state) AS doses_since_moved
FROM silver_vaccinations JOIN periods USING (patient_id)
WHERE administration_date IS NOT NULL
    AND (is_first OR valid_from::DATE <= administration_date)
    AND (is_current OR administration_date < valid_to::DATE)
GROUP BY ALL
