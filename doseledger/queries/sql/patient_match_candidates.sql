-- DuckDB counts edits in bytes, so each pair's characters are first mapped to ASCII.
WITH named AS (
    SELECT patient_id, date_of_birth, postcode, lower(full_name) AS name
    FROM silver_patients
    WHERE postcode <> '' AND first_name <> '' AND last_name <> ''
),
pairs AS (
    SELECT
        a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, a.name AS name_a, b.name AS name_b,
        array_to_string(list_sort(list_distinct(regexp_extract_all(a.name || b.name, '(?s).'))), '') AS alphabet,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS plain
    FROM named AS a JOIN named AS b USING (date_of_birth, postcode)
    WHERE a.patient_id < b.patient_id
)
SELECT
    patient_id_a, patient_id_b,
    min(levenshtein(translate(name_a, alphabet, plain), translate(name_b, alphabet, plain))) AS name_distance
FROM pairs
GROUP BY ALL
HAVING name_distance <= 2
