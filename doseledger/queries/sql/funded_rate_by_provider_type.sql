SELECT provider_type, avg(nip_funded_pct) AS nip_funded_pct
FROM provider_leaderboard
WHERE provider_type IS NOT NULL
GROUP BY ALL
