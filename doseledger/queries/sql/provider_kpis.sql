SELECT
    count(*) AS total_providers,
    round_even(round(10 * avg(avg_reporting_lag_days), 9), 0) / 10 AS avg_reporting_lag_days,
    coalesce(sum(late_reports_count), 0)::BIGINT AS late_reports
FROM provider_leaderboard
