-- Each table gets a row without a load time, which is not counted, so that an empty table has columns too.
WITH cells AS (
    SELECT 'raw_patients' AS table_name, *
    FROM (FROM raw_patients UNION ALL BY NAME SELECT NULL AS _loaded_at)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (_loaded_at, _source_file))))
    UNION ALL
    SELECT 'raw_providers' AS table_name, *
    FROM (FROM raw_providers UNION ALL BY NAME SELECT NULL AS _loaded_at)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (_loaded_at, _source_file))))
    UNION ALL
    SELECT 'raw_vaccinations' AS table_name, *
    FROM (FROM raw_vaccinations UNION ALL BY NAME SELECT NULL AS _loaded_at)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (_loaded_at, _source_file))))
)
SELECT
    table_name, column_name,
    count(_loaded_at) AS row_count,
    count(_loaded_at) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
    count(*) FILTER (NOT regexp_full_match(value, ' *') AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value)) AS max_length
FROM cells
GROUP BY ALL
