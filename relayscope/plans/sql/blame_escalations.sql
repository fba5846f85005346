WITH given AS (
    SELECT *,
           window_end - to_minutes(row_number() OVER (PARTITION BY stage, member, verdict ORDER BY window_end)) AS run
    FROM (SELECT window_end, 'server' AS stage, relay_ip AS member, room AS group_name, verdict FROM server_verdicts
          UNION ALL
          SELECT window_end, 'device', peer_id, isp_label, verdict FROM device_verdicts)
    WHERE verdict IS NOT NULL
),
measured AS (SELECT *, count(*) OVER (PARTITION BY stage, member, verdict, run) AS run_length FROM given)
SELECT b.window_end, b.stage, b.member, if(b.verdict IN ('room', 'isp'), 'widened', 'narrowed') AS direction,
       b.group_name, a.run_length AS windows_before
FROM measured a
JOIN measured b ON b.stage = a.stage AND b.member = a.member AND b.window_end = a.window_end + INTERVAL 1 MINUTE
WHERE a.verdict <> b.verdict
