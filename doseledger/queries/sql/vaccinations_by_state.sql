SELECT patient_state AS state, count(*) AS vaccinations
FROM vaccination_events
GROUP BY ALL
ORDER BY vaccinations DESC, state
