SELECT * EXCLUDE (missing_names, missing_medicare) FROM data_quality_summary
