SELECT *, raw_vaccinations - total_vaccinations AS duplicates_removed
FROM (SELECT count(patient_id) AS total_patients FROM raw_patients)
POSITIONAL JOIN (SELECT count(provider_id) AS total_providers FROM raw_providers)
POSITIONAL JOIN (SELECT count(*) AS total_vaccinations FROM silver_vaccinations)
POSITIONAL JOIN (SELECT count(*) AS raw_vaccinations FROM raw_vaccinations)
