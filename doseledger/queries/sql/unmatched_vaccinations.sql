FROM (
    SELECT
        vaccination_id, patient_id, provider_id, antigen, dose_number, administration_date, _loaded_at,
        administration_date IS NULL AS bad_date,
        NOT EXISTS (FROM raw_patients AS known WHERE known.patient_id = dose.patient_id) AS unknown_patient,
        NOT EXISTS (FROM raw_providers AS known WHERE known.provider_id = dose.provider_id) AS unknown_provider
    FROM silver_vaccinations AS dose
)
WHERE bad_date OR unknown_patient OR unknown_provider
