WITH gaps AS (
    SELECT
        state, postcode, count(*) AS total_patients, count(*) FILTER (antigens >= 3) AS covered,
        percentage(covered, total_patients) AS coverage_pct,
        greatest((95 * total_patients + 99) // 100 - covered, 0) AS shortfall
    FROM patient_antigen_counts
    WHERE state IS NOT NULL AND postcode IS NOT NULL
    GROUP BY state, postcode
)
SELECT *, rank() OVER (PARTITION BY state ORDER BY shortfall DESC) AS rank_in_state FROM gaps
