SELECT relay_ip, stale.server_machine_room AS stale_room, fresh.server_machine_room AS current_room,
       count(*) AS messages, count(DISTINCT peer_id) AS devices,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM relay_messages r
ASOF LEFT JOIN (SELECT DISTINCT $utc(edition_at) AS in_force FROM server_editions) e ON r.arrived_at >= e.in_force
LEFT JOIN load_server_info stale ON stale.ip = relay_ip
LEFT JOIN servers_per_edition fresh ON fresh.ip = relay_ip AND fresh.edition_at IS NOT DISTINCT FROM in_force
WHERE stale_room IS DISTINCT FROM current_room
GROUP BY ALL
