WITH running AS (
    SELECT
        patient_id, administration_date,
        count(DISTINCT antigen) OVER (PARTITION BY patient_id ORDER BY administration_date) AS antigens
    FROM vaccination_events
),
patients AS (
    SELECT patient_id, state, date_trunc('month', min(administration_date) FILTER (antigens >= 3))::DATE AS covered_in
    FROM current_patients LEFT JOIN running USING (patient_id)
    WHERE state IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT
        state, covered_in, patients,
        unnest((SELECT generate_series(min(covered_in), max(covered_in), INTERVAL 1 MONTH) FROM patients))::DATE
            AS month
    FROM (SELECT state, covered_in, count(*) AS patients FROM patients GROUP BY ALL)
)
SELECT
    state, month,
    sum(if(covered_in = month, patients, 0))::BIGINT AS newly_covered,
    sum(if(covered_in <= month, patients, 0))::BIGINT AS covered,
    sum(patients)::BIGINT AS total_patients,
    percentage(covered, total_patients) AS coverage_pct
FROM months
GROUP BY state, month
