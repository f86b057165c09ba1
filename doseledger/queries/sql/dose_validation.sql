WITH doses AS (
    SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY vial_serial_number) AS vial_patients
    FROM silver_vaccinations LEFT JOIN (SELECT patient_id, date_of_birth FROM current_patients) USING (patient_id)
)
FROM (
    SELECT
        unnest([
            if(dose_number IS NULL OR dose_number < 1, 'bad_dose_number', NULL),
            if(reporting_lag_days < 0, 'reported_before_given', NULL),
            if(administration_date < date_of_birth, 'given_before_birth', NULL),
            if(vial_serial_number IS NOT NULL AND vial_patients > 1, 'serial_reused', NULL)
        ]) AS rule,
        vaccination_id, patient_id, provider_id, antigen, dose_number, administration_date, reporting_date,
        vial_serial_number
    FROM doses
)
WHERE rule IS NOT NULL
