WITH ordered AS (
    SELECT *, count(*) FILTER (NOT bad) OVER (PARTITION BY peer_id, session_id ORDER BY event_time, row_key) AS breaks
    FROM stored_records
    WHERE event_time IS NOT NULL AND $present(peer_id) AND $present(session_id)
)
SELECT peer_id, session_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS records, count(*) FILTER (bad) AS bad_records, avg(rate) AS mean_rate,
       max($int(viewers)) AS peak_viewers, count(DISTINCT $text(relay_ip)) AS servers, max(run) AS longest_bad_run
FROM (SELECT *, count(*) FILTER (bad) OVER (PARTITION BY peer_id, session_id, breaks) AS run FROM ordered)
GROUP BY peer_id, session_id
