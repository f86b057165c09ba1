FROM (VALUES
    ('SILVER.PATIENTS', (SELECT count(*) FROM silver_patients)),
    ('SILVER.PROVIDERS', (SELECT count(*) FROM silver_providers)),
    ('SILVER.VACCINATIONS', (SELECT count(*) FROM silver_vaccinations)),
    ('SILVER.VACCINATION_EVENTS', (SELECT count(*) FROM vaccination_events)),
    ('GOLD.COVERAGE_BY_STATE', (SELECT count(*) FROM coverage_by_state)),
    ('GOLD.MONTHLY_VACCINATION_TRENDS', (SELECT count(*) FROM monthly_vaccination_trends)),
    ('GOLD.PROVIDER_PERFORMANCE', (SELECT count(*) FROM provider_performance)),
    ('GOLD.DATA_QUALITY_SUMMARY', (SELECT count(*) FROM data_quality_summary)),
    ('GOLD.CHILDHOOD_COVERAGE_MILESTONES', (SELECT count(*) FROM childhood_coverage_milestones))
) AS sizes(dt, "rows")
ORDER BY dt
