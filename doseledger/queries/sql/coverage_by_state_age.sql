WITH patients AS (
    SELECT *, if(date_of_birth <= DATE '2025-12-31', age_band(date_of_birth, DATE '2025-12-31'), 'Unknown') AS age_group
    FROM patient_antigen_counts
    WHERE state IS NOT NULL
)
SELECT
    state, age_group, is_indigenous, count(*) AS total_patients, count(*) FILTER (antigens >= 3) AS covered,
    percentage(covered, total_patients) AS coverage_pct
FROM patients
GROUP BY CUBE (state, age_group, is_indigenous)
HAVING total_patients > 0
