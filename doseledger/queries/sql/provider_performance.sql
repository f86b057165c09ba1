SELECT
    provider_id, practice_name, provider_type, provider_state AS state,
    count(*) AS total_doses_administered,
    count(DISTINCT patient_id) AS unique_patients_served,
    count(DISTINCT antigen) AS distinct_vaccines_given,
    min(administration_date) AS first_vaccination_date,
    max(administration_date) AS last_vaccination_date,
    sum(reporting_lag_days) / count(reporting_lag_days) AS avg_reporting_lag_days,
    count(*) FILTER (reporting_lag_days > 10) AS late_reports_count,
    percentage(count(*) FILTER (nip_funded = 'Y'), count(*)) AS nip_funded_pct
FROM vaccination_events
GROUP BY ALL
