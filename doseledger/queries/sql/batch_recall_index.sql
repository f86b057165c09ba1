SELECT
    vaccine_brand, batch_number, count(*) AS doses,
    count(DISTINCT patient_id) AS patients, count(DISTINCT provider_id) AS providers,
    min(administration_date) AS first_date, max(administration_date) AS last_date,
    count(DISTINCT patient_id) FILTER (phone <> '' OR email <> '') AS reachable_patients
FROM silver_vaccinations LEFT JOIN current_patients USING (patient_id)
WHERE batch_number <> ''
GROUP BY ALL
