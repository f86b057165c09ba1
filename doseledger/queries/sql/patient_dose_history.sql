SELECT
    patient_id, full_name, date_of_birth,
    count(administration_date) AS dated_doses,
    count(vaccination_id) - count(administration_date) AS undated_doses,
    coalesce(
        list(
            struct_pack(administration_date, antigen, dose_number, vaccine_brand, vaccination_id)
            ORDER BY administration_date, antigen NULLS FIRST, dose_number NULLS FIRST, vaccine_brand NULLS FIRST,
                vaccination_id
        ) FILTER (administration_date IS NOT NULL),
        []
    ) AS history
FROM current_patients LEFT JOIN silver_vaccinations USING (patient_id)
GROUP BY patient_id, full_name, date_of_birth
