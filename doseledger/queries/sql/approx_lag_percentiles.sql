SELECT
    provider_type, state, len(lags) AS reports,
    lags[(50 * reports + 99) // 100] AS p50_lag_days,
    lags[(90 * reports + 99) // 100] AS p90_lag_days,
    lags[(99 * reports + 99) // 100] AS p99_lag_days
FROM (
    SELECT provider_type, provider_state AS state, list_sort(list(reporting_lag_days)) AS lags
    FROM vaccination_events
    WHERE reporting_lag_days IS NOT NULL
    GROUP BY ALL
)
