SELECT * EXCLUDE (recency) FROM ranked_patient_records WHERE recency = 1
