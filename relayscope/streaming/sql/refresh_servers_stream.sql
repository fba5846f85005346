WITH reloads AS (
    SELECT reload_at, (SELECT max(edition_at) FROM edition_lines WHERE edition_at <= reload_at) AS edition_at
    FROM (SELECT midnight + INTERVAL 14 HOUR + to_minutes(unnest(range(35, 41))) AS reload_at
          FROM (SELECT DISTINCT (arrived_at::date - unnest([0, 1]))::timestamp AS midnight FROM device_reports))
)
SELECT l.edition_at, r.relay_ip, s.server_machine_room AS room,
       count(*) AS records, count(*) FILTER (bad) AS bad_records
FROM device_reports p
JOIN relay_messages r ON r.row_key = p.row_key AND r.batch_end = p.batch_end
ASOF JOIN reloads l ON p.arrived_at >= l.reload_at
LEFT JOIN edition_lines s ON s.ip = r.relay_ip AND s.edition_at IS NOT DISTINCT FROM l.edition_at
GROUP BY ALL
