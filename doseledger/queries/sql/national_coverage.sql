SELECT
    status_filter,
    coalesce(percentage_to_even(sum(covered), sum(total_patients)), 0) AS national_pct,
    round(national_pct - 95, 2) AS gap_to_target_pct,
    first(state ORDER BY coverage_pct DESC, state) AS highest_state,
    max(coverage_pct) AS highest_pct,
    last(state ORDER BY coverage_pct DESC, state) AS lowest_state,
    min(coverage_pct) AS lowest_pct
FROM (VALUES ('All'), ('Indigenous only'), ('Non-indigenous only')) AS choices(status_filter)
LEFT JOIN coverage_state_summary USING (status_filter)
GROUP BY status_filter
