FROM (VALUES
    ('overview_kpis', (SELECT count(*) FROM overview_kpis)),
    ('vaccinations_by_state', (SELECT count(*) FROM vaccinations_by_state)),
    ('vaccinations_by_age_group', (SELECT count(*) FROM vaccinations_by_age_group)),
    ('top_vaccines', (SELECT count(*) FROM top_vaccines)),
    ('coverage_state_choices', (SELECT count(*) FROM coverage_state_choices)),
    ('coverage_detail', (SELECT count(*) FROM coverage_detail)),
    ('coverage_state_summary', (SELECT count(*) FROM coverage_state_summary)),
    ('national_coverage', (SELECT count(*) FROM national_coverage)),
    ('trend_detail', (SELECT count(*) FROM trend_detail)),
    ('monthly_doses', (SELECT count(*) FROM monthly_doses)),
    ('monthly_unique_patients', (SELECT count(*) FROM monthly_unique_patients)),
    ('antigen_trend_pivot', (SELECT count(*) FROM antigen_trend_pivot)),
    ('monthly_reporting_lag', (SELECT count(*) FROM monthly_reporting_lag)),
    ('provider_leaderboard', (SELECT count(*) FROM provider_leaderboard)),
    ('provider_kpis', (SELECT count(*) FROM provider_kpis)),
    ('doses_by_provider_type', (SELECT count(*) FROM doses_by_provider_type)),
    ('funded_rate_by_provider_type', (SELECT count(*) FROM funded_rate_by_provider_type)),
    ('quality_kpis', (SELECT count(*) FROM quality_kpis))
) AS published(report, row_count)
