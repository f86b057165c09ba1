WITH trends AS (FROM monthly_vaccination_trends WHERE antigen IS NOT NULL),
cells AS (
    SELECT month, unnest((SELECT list(DISTINCT antigen) FROM trends)) AS antigen
    FROM (SELECT DISTINCT month FROM trends)
)
SELECT month, antigen, coalesce(sum(doses_administered), 0)::BIGINT AS doses
FROM cells LEFT JOIN trends USING (month, antigen)
GROUP BY ALL
