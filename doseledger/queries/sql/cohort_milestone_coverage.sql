WITH due AS (
    SELECT
        patient_id, state, year(date_of_birth) AS birth_year,
        unnest(['1 Year', '2 Years', '5 Years']) AS milestone, date_of_birth + to_months(unnest([12, 24, 60])) AS due_on
    FROM current_patients
),
children AS (
    SELECT
        patient_id, milestone, birth_year, state,
        count(DISTINCT antigen) FILTER (administration_date <= due_on) AS antigens
    FROM due LEFT JOIN vaccination_events USING (patient_id)
    WHERE due_on <= DATE '2025-12-31'
    GROUP BY ALL
)
SELECT
    milestone, birth_year, state, count(*) AS total_children, count(*) FILTER (antigens >= 4) AS fully_immunised,
    percentage(fully_immunised, total_children) AS coverage_rate_pct,
    round(coverage_rate_pct - 95, 2) AS gap_to_target_pct
FROM children
GROUP BY milestone, birth_year, state
