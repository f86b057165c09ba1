CREATE MACRO title_case(sent) AS array_to_string(
    list_transform(
        regexp_extract_all(lower(trim(sent, ' ')), '(?s)(?:[^[:space:][:punct:]]|'')+|.'),
        lambda word: upper(word[1]) || word[2:]
    ),
    ''
);

CREATE MACRO parsed_date(sent) AS CASE
    WHEN regexp_full_match(sent, ' *\d\d\d\d-\d\d?-\d\d? *') AND sent NOT LIKE '%0000-%'
    THEN try_strptime(trim(sent), '%Y-%m-%d')::DATE
END;

CREATE MACRO age_band(born, aged_on) AS CASE
    WHEN date_diff('month', born, aged_on) < 12 THEN 'Infant (<1yr)'
    WHEN date_diff('month', born, aged_on) < 24 THEN 'Toddler (1-2yr)'
    WHEN date_diff('month', born, aged_on) < 60 THEN 'Preschool (2-5yr)'
    WHEN date_diff('year', born, aged_on) < 12 THEN 'Child (5-12yr)'
    WHEN date_diff('year', born, aged_on) < 18 THEN 'Adolescent (12-18yr)'
    WHEN date_diff('year', born, aged_on) < 65 THEN 'Adult (18-65yr)'
    ELSE 'Senior (65+yr)'
END;

-- Rates are rounded in whole numbers, because DuckDB divides decimals as doubles.
CREATE MACRO rounded_ratio(part, whole) AS (200 * part + whole) // nullif(2 * whole, 0) / 100;

CREATE MACRO percentage(part, whole) AS rounded_ratio(100 * part, whole);

CREATE MACRO percentage_to_even(part, whole) AS
    ((20000 * part + whole) // nullif(2 * whole, 0) - (20000 * part % nullif(4 * whole, 0) = whole)::INT) / 100;
