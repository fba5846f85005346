SELECT ip, CASE WHEN listings IS NULL THEN 'unlisted' WHEN t.messages IS NULL THEN 'idle' ELSE 'active' END AS status,
       server_machine_room AS room, coalesce(t.messages, 0) AS messages, coalesce(t.devices, 0) AS devices,
       first_seen, last_seen
FROM load_server_info
FULL JOIN (SELECT relay_ip AS ip, count(*) AS messages, count(DISTINCT peer_id) AS devices,
                  min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
           FROM relay_messages GROUP BY ALL) t USING (ip)
