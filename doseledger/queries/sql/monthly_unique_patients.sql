SELECT month, sum(unique_patients)::BIGINT AS unique_patients
FROM monthly_vaccination_trends
GROUP BY month
ORDER BY month
