SELECT
    patient_id, antigen, dose_number, given_on AS administration_date,
    count(*) AS versions,
    count(DISTINCT _loaded_at) AS loads,
    min(_loaded_at) AS first_loaded_at,
    max(_loaded_at) AS last_loaded_at,
    arg_min(vaccination_id, recency) AS kept_vaccination_id,
    count(DISTINCT [provider_id]) > 1 AS provider_differs,
    count(DISTINCT [upper(trim(nip_funded, ' '))]) > 1 AS funding_differs
FROM ranked_dose_reports
GROUP BY ALL
HAVING versions > 1
