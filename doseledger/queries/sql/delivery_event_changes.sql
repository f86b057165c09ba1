SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS delta
FROM (SELECT *, 1 AS sign FROM delivered.vaccination_events UNION ALL SELECT *, -1 FROM vaccination_events)
GROUP BY ALL
HAVING sum(sign) <> 0
