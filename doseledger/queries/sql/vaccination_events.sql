WITH patient AS (
    SELECT
        patient_id, first_name AS patient_first_name, last_name AS patient_last_name, date_of_birth AS patient_dob,
        gender AS patient_gender, indigenous_status AS patient_indigenous_status,
        is_indigenous AS patient_is_indigenous, state AS patient_state, postcode AS patient_postcode
    FROM silver_patients
),
provider AS (
    SELECT provider_id, provider_type, practice_name, provider_full_name, state AS provider_state FROM silver_providers
)
SELECT * EXCLUDE (admin_date_parse_failed, _loaded_at, _source_file)
FROM silver_vaccinations JOIN patient USING (patient_id) JOIN provider USING (provider_id)
WHERE NOT admin_date_parse_failed
