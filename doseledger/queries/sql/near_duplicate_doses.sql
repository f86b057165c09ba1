WITH doses AS (
    SELECT patient_id, upper(antigen) AS antigen, administration_date AS given_on, provider_id
    FROM silver_vaccinations
    WHERE administration_date IS NOT NULL AND antigen <> ''
),
gaps AS (
    SELECT *, given_on - lag(given_on) OVER (PARTITION BY patient_id, antigen ORDER BY given_on) AS gap FROM doses
),
runs AS (SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY patient_id, antigen ORDER BY given_on) AS run FROM gaps)
SELECT
    patient_id, antigen, min(given_on) AS first_date, max(given_on) AS last_date,
    count(*) AS doses, count(DISTINCT provider_id) AS providers
FROM runs
GROUP BY patient_id, antigen, run
HAVING count(*) > 1
