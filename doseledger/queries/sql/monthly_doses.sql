SELECT month, sum(doses_administered)::BIGINT AS doses_administered
FROM monthly_vaccination_trends
GROUP BY month
ORDER BY month
