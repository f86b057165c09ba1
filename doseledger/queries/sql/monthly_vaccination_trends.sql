SELECT
    date_trunc('month', administration_date)::DATE AS month, patient_state AS state, antigen, nip_funded,
    count(*) AS doses_administered,
    count(DISTINCT patient_id) AS unique_patients,
    count(DISTINCT provider_id) AS active_providers,
    sum(reporting_lag_days) / count(reporting_lag_days) AS avg_reporting_lag_days
FROM vaccination_events
WHERE year(administration_date) >= 2021
GROUP BY ALL
