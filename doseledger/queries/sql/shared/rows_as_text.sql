-- Every row of the twelve tables as text. Each table also has one null, so that an empty one is not missed.
SELECT dt, unnest(list_append(texts, NULL)) AS text
FROM (VALUES
    ('BRONZE.RAW_PATIENTS', (SELECT list(to_json(t)::VARCHAR) FROM raw_patients AS t)),
    ('BRONZE.RAW_PROVIDERS', (SELECT list(to_json(t)::VARCHAR) FROM raw_providers AS t)),
    ('BRONZE.RAW_VACCINATIONS', (SELECT list(to_json(t)::VARCHAR) FROM raw_vaccinations AS t)),
    ('SILVER.PATIENTS', (SELECT list(to_json(t)::VARCHAR) FROM silver_patients AS t)),
    ('SILVER.PROVIDERS', (SELECT list(to_json(t)::VARCHAR) FROM silver_providers AS t)),
    ('SILVER.VACCINATIONS', (SELECT list(to_json(t)::VARCHAR) FROM silver_vaccinations AS t)),
    ('SILVER.VACCINATION_EVENTS', (SELECT list(to_json(t)::VARCHAR) FROM vaccination_events AS t)),
    ('GOLD.COVERAGE_BY_STATE', (SELECT list(to_json(t)::VARCHAR) FROM coverage_by_state AS t)),
    ('GOLD.MONTHLY_VACCINATION_TRENDS', (SELECT list(to_json(t)::VARCHAR) FROM monthly_vaccination_trends AS t)),
    ('GOLD.PROVIDER_PERFORMANCE', (SELECT list(to_json(t)::VARCHAR) FROM provider_performance AS t)),
    ('GOLD.DATA_QUALITY_SUMMARY', (SELECT list(to_json(t)::VARCHAR) FROM data_quality_summary AS t)),
    ('GOLD.CHILDHOOD_COVERAGE_MILESTONES', (SELECT list(to_json(t)::VARCHAR) FROM childhood_coverage_milestones AS t))
) AS contents(dt, texts)
