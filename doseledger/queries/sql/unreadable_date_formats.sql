WITH dates AS (
    SELECT 'date_of_birth' AS column_name, date_of_birth AS value, _loaded_at FROM raw_patients
    UNION ALL SELECT 'administration_date', administration_date, _loaded_at FROM raw_vaccinations
    UNION ALL SELECT 'reporting_date', reporting_date, _loaded_at FROM raw_vaccinations
)
SELECT
    column_name,
    regexp_replace(translate(trim(value, ' '), '012345678', '999999999'), '\pL+', 'A', 'g') AS shape,
    count(*) AS row_count, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM dates
WHERE value IS NOT NULL AND parsed_date(value) IS NULL
GROUP BY ALL
