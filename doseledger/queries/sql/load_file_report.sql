SELECT
    file_name, feed,
    count(feed) FILTER (is_record) AS records,
    count(feed) FILTER (is_record AND readable) AS rows_loaded,
    count(feed) FILTER (is_record AND NOT readable) AS rows_rejected,
    count(feed) FILTER (is_record AND readable AND len(fields) < width) AS short_rows,
    count(feed) FILTER (is_record AND readable AND len(fields) > width) AS long_rows,
    min(line_no) FILTER (feed IS NOT NULL AND is_record AND NOT readable) AS first_rejected_line
FROM landed_records
LEFT JOIN (VALUES ('patients', 13), ('providers', 9), ('vaccinations', 14)) AS feeds(feed, width)
    ON contains(file_name, feed)
GROUP BY ALL
