WITH marked AS (
    SELECT *, coalesce(bad AND lag(bad) OVER in_time
                       AND lag(arrived_at) OVER in_time >= arrived_at - INTERVAL 10 MINUTE, false) AS goes_on
    FROM device_reports
    WHERE $present(session_id)
    WINDOW in_time AS (PARTITION BY peer_id, session_id ORDER BY arrived_at, msg_id)
)
SELECT first(msg_id ORDER BY arrived_at, msg_id) AS first_msg_id, peer_id, session_id, min(arrived_at) AS started_at,
       list(arrived_at ORDER BY arrived_at)[3] AS alert_at, max(arrived_at) AS ended_at,
       count(*) AS reports, max(rate) AS worst_rate
FROM (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY peer_id, session_id ORDER BY arrived_at, msg_id) AS run
      FROM marked)
GROUP BY peer_id, session_id, run
HAVING count(*) >= 3
