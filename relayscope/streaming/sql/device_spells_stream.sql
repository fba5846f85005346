WITH marked AS (
    SELECT *, lag(event_time) OVER (PARTITION BY peer_id ORDER BY event_time) < event_time - INTERVAL 5 MINUTE AS gap
    FROM device_reports
    WHERE abs(epoch_us(arrived_at) - epoch_us(event_time)) <= 600000000
)
SELECT peer_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS reports,
       count(*) FILTER (bad) AS bad_reports, count(DISTINCT $text(session_id)) AS sessions
FROM (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY peer_id ORDER BY event_time) AS spell FROM marked)
GROUP BY peer_id, spell
