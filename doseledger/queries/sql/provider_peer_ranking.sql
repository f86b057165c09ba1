SELECT
    provider_id, practice_name, provider_type, state, doses,
    count(*) OVER peer AS peers,
    rank() OVER (peer ORDER BY doses DESC) AS volume_rank,
    percentage(doses, sum(doses) OVER peer) AS dose_share_pct,
    percentage(late_reports_count, doses) AS late_pct,
    percentage(sum(late_reports_count) OVER peer, sum(doses) OVER peer) AS peer_late_pct
FROM (SELECT *, total_doses_administered AS doses FROM provider_performance)
WINDOW peer AS (PARTITION BY provider_type, state)
