SELECT *, percentage(date_parse_failures, total_records) AS date_failure_pct
FROM (
    SELECT
        'PATIENTS', count(*), count(*) - count(date_of_birth), count(*) - count(full_name),
        count(*) - count(medicare_number)
    FROM silver_patients
    UNION ALL
    SELECT 'VACCINATIONS', count(*), count(*) - count(administration_date), 0, 0
    FROM silver_vaccinations
) AS counts(source_table, total_records, date_parse_failures, missing_names, missing_medicare)
