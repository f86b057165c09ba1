SELECT
    row_number() OVER (
        ORDER BY total_doses_administered DESC, provider_id, practice_name, provider_type, state
    ) AS position,
    * EXCLUDE (provider_id, first_vaccination_date, last_vaccination_date)
FROM provider_performance
ORDER BY position
LIMIT 500
