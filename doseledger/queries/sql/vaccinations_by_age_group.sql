SELECT age_band(patient_dob, administration_date) AS age_group, count(*) AS vaccinations
FROM vaccination_events
GROUP BY ALL
ORDER BY vaccinations DESC, age_group
