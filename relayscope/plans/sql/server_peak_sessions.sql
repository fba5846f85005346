WITH visits AS (
    SELECT relay_ip, min(event_time) AS begins, max(event_time) AS ends, bool_or(bad) AS suffered,
           count(*) OVER (PARTITION BY relay_ip) AS stays
    FROM stored_records
    WHERE event_time IS NOT NULL AND $present(peer_id) AND $present(session_id) AND $present(relay_ip)
    GROUP BY relay_ip, peer_id, session_id
)
SELECT relay_ip, stays, count(*) AS peak_sessions, peak_at, count(*) FILTER (suffered) AS bad_at_peak
FROM (SELECT DISTINCT relay_ip, begins AS peak_at FROM visits) JOIN visits USING (relay_ip)
WHERE peak_at BETWEEN begins AND ends
GROUP BY relay_ip, stays, peak_at
QUALIFY row_number() OVER (PARTITION BY relay_ip ORDER BY count(*) DESC, peak_at) = 1
