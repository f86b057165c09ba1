WITH RECURSIVE visits AS (
    SELECT *, count(*) OVER (PARTITION BY provider_id) AS base
    FROM (SELECT DISTINCT provider_id, patient_id FROM vaccination_events)
),
links AS (
    SELECT a.provider_id AS here, b.provider_id AS there
    FROM visits AS a JOIN visits AS b USING (patient_id)
    GROUP BY a.provider_id, b.provider_id, a.base, b.base
    HAVING count(*) >= 3 AND 10 * count(*) >= greatest(a.base, b.base)
),
reached(provider_id, here) AS (
    SELECT provider_id, provider_id FROM visits
    UNION
    SELECT provider_id, there FROM reached JOIN links USING (here)
),
members AS (SELECT provider_id, min(here) AS network_id, count(*) AS network_providers FROM reached GROUP BY ALL)
SELECT provider_id, network_id, network_providers, network_patients
FROM members
JOIN (
    SELECT network_id, count(DISTINCT patient_id) AS network_patients
    FROM members JOIN visits USING (provider_id)
    GROUP BY ALL
) USING (network_id)
