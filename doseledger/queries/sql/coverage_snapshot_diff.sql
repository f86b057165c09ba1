SELECT
    state, is_indigenous,
    coalesce(earlier.total_patients, 0) AS patients_then, coalesce(present.total_patients, 0) AS patients_now,
    coalesce(earlier.patients_3plus_antigens, 0) AS covered_then,
    coalesce(present.patients_3plus_antigens, 0) AS covered_now,
    earlier.coverage_rate_pct AS rate_then_pct, present.coverage_rate_pct AS rate_now_pct,
    round(rate_now_pct - rate_then_pct, 2) AS change_pct
FROM before_2025.coverage_by_state AS earlier FULL JOIN coverage_by_state AS present USING (state, is_indigenous)
