WITH given AS (
    SELECT patient_id, antigen, dose_number, min(administration_date) AS given_on
    FROM vaccination_events
    WHERE antigen IS NOT NULL AND dose_number >= 1
    GROUP BY ALL
)
SELECT
    dose.antigen, dose.dose_number, count(*) AS patients, count(later.given_on) AS continued,
    percentage(patients - continued, patients) AS dropout_pct, median(later.given_on - dose.given_on) AS median_gap_days
FROM given AS dose
LEFT JOIN given AS later
    ON later.patient_id = dose.patient_id AND later.antigen = dose.antigen
    AND later.dose_number - 1 = dose.dose_number AND later.given_on > dose.given_on
GROUP BY dose.antigen, dose.dose_number
