WITH chosen AS (
    SELECT request, state, total_patients, covered, coverage_pct
    FROM (VALUES
        (1, NULL, 'All'),
        (2, ['NSW', 'QLD', 'WA', 'NT'], 'Indigenous only'),
        (3, ['VIC', 'TAS', 'VIC', 'ZZ'], 'Non-indigenous only'),
        (4, [], 'All')
    ) AS requests(request, states, status)
    LEFT JOIN coverage_state_summary ON status_filter = status AND coalesce(list_contains(states, state), true)
)
SELECT
    request::BIGINT AS request, state, if(state IS NULL, NULL, row_number() OVER ranking) AS position,
    total_patients, covered, coverage_pct,
    coalesce(percentage_to_even(all_covered, all_patients), 0) AS national_pct,
    round(national_pct - 95, 2) AS gap_to_target_pct,
    first(state) OVER ranking AS highest_state, last(state) OVER ranking AS lowest_state
FROM chosen
JOIN (SELECT request, sum(covered) AS all_covered, sum(total_patients) AS all_patients FROM chosen GROUP BY ALL)
    USING (request)
WINDOW ranking AS (
    PARTITION BY request ORDER BY coverage_pct DESC, state ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
