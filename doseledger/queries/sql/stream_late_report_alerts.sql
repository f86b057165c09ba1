WITH lags AS (
    SELECT
        provider_id, parsed_date(reporting_date) AS reported_on, reported_on - parsed_date(administration_date) AS lag
    FROM raw_vaccinations
)
SELECT
    provider_id, date_trunc('week', reported_on)::DATE AS week_start,
    count(*) AS reports, count(*) FILTER (lag > 10) AS late_reports, max(lag) AS max_lag_days
FROM lags
WHERE provider_id IS NOT NULL AND lag IS NOT NULL
GROUP BY ALL
HAVING late_reports > 0
