SELECT month, avg(avg_lag_days) AS avg_lag_days FROM trend_detail GROUP BY month ORDER BY month
