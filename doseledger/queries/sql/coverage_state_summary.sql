WITH sums AS (
    SELECT
        status_filter, state, sum(total_patients)::BIGINT AS total_patients,
        sum(patients_3plus_antigens)::BIGINT AS covered
    FROM (
        SELECT *, unnest(['All', if(is_indigenous, 'Indigenous only', 'Non-indigenous only')]) AS status_filter
        FROM coverage_by_state
    )
    GROUP BY ALL
)
SELECT *, percentage_to_even(covered, total_patients) AS coverage_pct
FROM sums
ORDER BY status_filter, coverage_pct DESC, state
