WITH summaries AS (
    SELECT patient_id, count(*) AS doses, count(DISTINCT antigen) AS antigens
    FROM vaccination_events
    GROUP BY patient_id, patient_state, patient_is_indigenous
)
SELECT
    state, is_indigenous,
    count(*) AS total_patients,
    coalesce(sum(doses), 0)::BIGINT AS total_doses_administered,
    count(*) FILTER (antigens >= 5) AS patients_5plus_antigens,
    count(*) FILTER (antigens >= 3) AS patients_3plus_antigens,
    count(*) FILTER (doses IS NULL) AS patients_no_vaccination,
    percentage(patients_3plus_antigens, total_patients) AS coverage_rate_pct,
    percentage(patients_no_vaccination, total_patients) AS unvaccinated_rate_pct,
    rounded_ratio(total_doses_administered, total_patients) AS avg_doses_per_patient
FROM silver_patients LEFT JOIN summaries USING (patient_id)
WHERE state IS NOT NULL
GROUP BY state, is_indigenous
