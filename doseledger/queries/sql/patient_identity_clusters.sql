WITH RECURSIVE records AS (
    SELECT patient_id, date_of_birth, first_name, last_name, postcode, trim(medicare_number, ' ') AS card
    FROM silver_patients
),
links AS (
    SELECT DISTINCT a.patient_id AS here, b.patient_id AS there
    FROM records AS a JOIN records AS b USING (date_of_birth, first_name)
    WHERE first_name <> '' AND (
        (a.card = b.card AND a.card <> '')
        OR (a.last_name = b.last_name AND a.last_name <> '' AND a.postcode = b.postcode AND a.postcode <> '')
    )
),
reached(patient_id, here) AS (
    SELECT patient_id, patient_id FROM records
    UNION
    SELECT patient_id, there FROM reached JOIN links USING (here)
)
SELECT patient_id, min(here) AS person_id, count(*) AS id_count FROM reached GROUP BY ALL
