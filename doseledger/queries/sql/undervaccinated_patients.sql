SELECT
    patient_id, state, postcode, date_of_birth, coalesce(antigens, 0) AS antigens_received,
    last_vaccination_date, last_provider_id
FROM patient_antigen_counts
WHERE antigens_received < 3
