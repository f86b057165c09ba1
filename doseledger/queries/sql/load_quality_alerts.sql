WITH checks(table_name, column_name, loaded_at, failed) AS (
    SELECT 'raw_patients', 'patient_id', _loaded_at, patient_id IS NULL FROM raw_patients
    UNION ALL
    SELECT 'raw_patients', 'date_of_birth', _loaded_at, parsed_date(date_of_birth) IS NULL FROM raw_patients
    UNION ALL
    SELECT 'raw_providers', 'provider_id', _loaded_at, provider_id IS NULL FROM raw_providers
    UNION ALL
    SELECT
        'raw_vaccinations', unnest(['vaccination_id', 'patient_id', 'provider_id']), _loaded_at,
        unnest([vaccination_id, patient_id, provider_id]) IS NULL
    FROM raw_vaccinations
    UNION ALL
    SELECT
        'raw_vaccinations', unnest(['administration_date', 'reporting_date']), _loaded_at,
        unnest([parsed_date(administration_date), parsed_date(reporting_date)]) IS NULL
    FROM raw_vaccinations
),
days AS (
    SELECT
        table_name, column_name, loaded_at::DATE AS load_day,
        count(*) AS row_count, count(*) FILTER (failed) AS failures
    FROM checks
    GROUP BY ALL
),
compared AS (
    SELECT today.*, sum(earlier.failures) AS earlier_failures, sum(earlier.row_count) AS earlier_rows
    FROM days AS today
    LEFT JOIN days AS earlier
        ON earlier.table_name = today.table_name AND earlier.column_name = today.column_name
        AND earlier.load_day < today.load_day
    GROUP BY ALL
)
SELECT
    table_name, column_name, load_day, row_count, failures,
    percentage(failures, row_count) AS failure_pct,
    percentage(earlier_failures, earlier_rows) AS usual_pct,
    (failures >= 5 AND failures > usual * row_count + 4 * sqrt(usual * row_count * (1 - usual))) IS TRUE AS is_alert
FROM (SELECT *, earlier_failures / earlier_rows AS usual FROM compared)
