WITH cells AS (FROM coverage_by_state_age WHERE state IS NOT NULL),
sides AS (
    SELECT
        ours.state, ours.age_group,
        ours.total_patients AS indigenous_patients, theirs.total_patients AS other_patients,
        ours.coverage_pct AS indigenous_pct, theirs.coverage_pct AS other_pct,
        100 * (ours.covered / ours.total_patients - theirs.covered / theirs.total_patients) AS gap,
        ours.total_patients * theirs.total_patients / (ours.total_patients + theirs.total_patients) AS weight
    FROM cells AS ours
    JOIN cells AS theirs ON theirs.state = ours.state AND theirs.age_group IS NOT DISTINCT FROM ours.age_group
    WHERE ours.is_indigenous AND NOT theirs.is_indigenous
),
adjusted AS (
    SELECT state, round((sum(gap * weight) / sum(weight))::DECIMAL(18, 9), 2)::DOUBLE AS age_adjusted_gap_pct
    FROM sides
    WHERE age_group IS NOT NULL
    GROUP BY state
)
SELECT
    state, indigenous_patients, other_patients, indigenous_pct, other_pct,
    round(indigenous_pct - other_pct, 2) AS gap_pct, age_adjusted_gap_pct
FROM sides LEFT JOIN adjusted USING (state)
WHERE age_group IS NULL
