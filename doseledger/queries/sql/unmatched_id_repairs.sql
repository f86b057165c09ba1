WITH known AS (
    SELECT 'patient' AS entity, patient_id AS id FROM silver_patients
    UNION SELECT 'provider', provider_id FROM silver_providers
),
sent AS (
    SELECT unnest(['patient', 'provider']) AS entity, unnest([patient_id, provider_id]) AS id FROM silver_vaccinations
),
strays AS (SELECT entity, id, count(*) AS doses FROM sent ANTI JOIN known USING (entity, id) GROUP BY ALL)
SELECT strays.entity, strays.id AS sent_id, any_value(known.id) AS known_id, doses
FROM strays
JOIN known ON known.entity = strays.entity AND upper(trim(known.id, ' ')) = upper(trim(strays.id, ' '))
GROUP BY ALL
HAVING count(*) = 1
