SELECT provider_type, sum(total_doses_administered)::BIGINT AS total_doses_administered
FROM provider_leaderboard
WHERE provider_type IS NOT NULL
GROUP BY ALL
