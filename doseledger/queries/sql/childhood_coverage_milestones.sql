WITH children AS (
    SELECT
        patient_id, patient_state, patient_is_indigenous, patient_dob AS born,
        count(DISTINCT antigen) AS antigens, max(administration_date) AS latest
    FROM vaccination_events
    GROUP BY ALL
)
SELECT
    if(latest <= born + INTERVAL 2 YEAR, '1 Year', if(latest <= born + INTERVAL 5 YEAR, '2 Years', '5 Years'))
        AS milestone,
    patient_state AS state,
    patient_is_indigenous AS is_indigenous,
    count(*) AS total_children,
    count(*) FILTER (antigens >= 4) AS fully_immunised,
    percentage(fully_immunised, total_children) AS coverage_rate_pct,
    95::DOUBLE AS target_rate_pct,
    round(coverage_rate_pct - 95, 2) AS gap_to_target_pct
FROM children
WHERE latest >= born + INTERVAL 1 YEAR
GROUP BY milestone, state, is_indigenous
