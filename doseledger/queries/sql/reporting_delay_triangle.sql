WITH doses AS (
    SELECT
        date_trunc('month', given_on)::DATE AS month,
        date_diff('month', given_on, min(_loaded_at)::DATE) AS delay_months
    FROM ranked_dose_reports
    WHERE given_on IS NOT NULL
    GROUP BY patient_id, antigen, dose_number, given_on
)
SELECT
    month, delay_months, doses,
    (sum(doses) OVER (PARTITION BY month ORDER BY delay_months))::BIGINT AS cumulative_doses,
    percentage(cumulative_doses, sum(doses) OVER (PARTITION BY month)) AS completeness_pct
FROM (SELECT month, delay_months, count(*) AS doses FROM doses GROUP BY ALL)
