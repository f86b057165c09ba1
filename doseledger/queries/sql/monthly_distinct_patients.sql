WITH visits AS (
    SELECT DISTINCT patient_state AS state, patient_id, date_trunc('month', administration_date)::DATE AS month
    FROM vaccination_events
),
dated AS (SELECT *, min(month) OVER (PARTITION BY state, patient_id) AS first_month FROM visits)
SELECT
    shown.state, shown.month,
    count(*) FILTER (dated.month = shown.month) AS patients,
    count(DISTINCT patient_id) AS patients_12_months,
    count(*) FILTER (first_month = shown.month) AS first_time_patients
FROM (SELECT DISTINCT state, month FROM visits) AS shown
JOIN dated
    ON dated.state IS NOT DISTINCT FROM shown.state
    AND dated.month BETWEEN shown.month - INTERVAL 11 MONTH AND shown.month
GROUP BY ALL
