WITH nested AS (
    SELECT window_end, verdict AS kind, if(verdict = 'room', room, relay_ip) AS entity FROM server_verdicts_nested
    UNION
    SELECT window_end, verdict, if(verdict = 'isp', isp_label, peer_id) FROM device_verdicts_nested
)
SELECT kind, entity, count(*) FILTER (s.window_end = n.window_end) AS both_windows,
       count(*) FILTER (n.window_end IS NULL) AS single_only, count(*) FILTER (s.window_end IS NULL) AS nested_only
FROM localize_faults s FULL JOIN nested n USING (window_end, kind, entity)
GROUP BY kind, entity
