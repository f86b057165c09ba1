SELECT * EXCLUDE (avg_reporting_lag_days), round(avg_reporting_lag_days::DECIMAL(18, 9), 1)::DOUBLE AS avg_lag_days
FROM monthly_vaccination_trends
ORDER BY month
