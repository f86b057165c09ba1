SELECT state, is_indigenous, total_patients, patients_3plus_antigens AS covered, coverage_rate_pct AS coverage_pct
FROM coverage_by_state
WHERE state IN ('NSW', 'QLD', 'WA', 'NT') AND is_indigenous
