WITH members AS (FROM patient_identity_clusters JOIN patient_antigen_counts USING (patient_id)),
persons AS (
    SELECT
        person_id, first(state ORDER BY _loaded_at DESC, patient_id) AS state, count(*) AS ids, max(antigens) AS alone
    FROM members
    GROUP BY person_id
),
pooled AS (
    SELECT person_id, count(DISTINCT antigen) AS together
    FROM members JOIN vaccination_events USING (patient_id)
    GROUP BY ALL
)
SELECT
    state, count(*) AS persons, sum(ids)::BIGINT AS patient_ids, count(*) FILTER (together >= 3) AS covered,
    count(*) FILTER (together >= 3 AND alone < 3) AS covered_by_linking, percentage(covered, count(*)) AS coverage_pct
FROM persons LEFT JOIN pooled USING (person_id)
WHERE state IS NOT NULL
GROUP BY state
