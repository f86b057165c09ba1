SELECT antigen, vaccine_brand, count(*) AS doses
FROM vaccination_events
GROUP BY ALL
ORDER BY doses DESC, antigen, vaccine_brand
LIMIT 10
