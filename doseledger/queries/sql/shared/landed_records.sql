SELECT
    *,
    line_no > min(line_no) OVER (PARTITION BY file_name) AND text <> '' AS is_record,
    max(landed_at) OVER (PARTITION BY file_name) AS loaded_at,
    regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') AS readable,
    list_transform(
        regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
FROM (SELECT *, regexp_replace(line, '\r\z', '') AS text FROM landing_lines)
