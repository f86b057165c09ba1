WITH sightings AS (
    SELECT patient_id, trim(antigen, ' ') AS antigen, min(_loaded_at) AS seen_at
    FROM ranked_dose_reports
    WHERE antigen IS NOT NULL AND given_on IS NOT NULL
    GROUP BY ALL
)
SELECT patient_id, min(seen_at) AS first_seen_at, list_sort(list(seen_at))[3] AS covered_at, count(*) AS antigens
FROM sightings
GROUP BY ALL
HAVING antigens >= 3
