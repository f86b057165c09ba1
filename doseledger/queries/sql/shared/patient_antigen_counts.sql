SELECT *
FROM current_patients
LEFT JOIN (
    SELECT
        patient_id, count(DISTINCT antigen) AS antigens, max(administration_date) AS last_vaccination_date,
        first(provider_id ORDER BY administration_date DESC, provider_id) AS last_provider_id
    FROM vaccination_events
    GROUP BY ALL
) USING (patient_id)
