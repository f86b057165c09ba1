WITH doses AS (
    SELECT
        provider_id, reporting_lag_days AS lag,
        CASE WHEN lag >= 0
            THEN len(list_filter(generate_series(1, lag), lambda days: isodow(administration_date + days::INT) <= 5))
        END AS working_lag
    FROM silver_vaccinations
    WHERE provider_id IS NOT NULL
)
SELECT
    provider_id, count(*) AS doses, count(working_lag) AS measurable,
    count(*) FILTER (working_lag > 10) AS late_working, count(*) FILTER (lag > 10) AS late_calendar,
    percentage(measurable - late_working, measurable) AS on_time_pct, avg(working_lag) AS avg_working_lag
FROM doses
GROUP BY provider_id
