SELECT DISTINCT state FROM coverage_by_state ORDER BY state
