SELECT msg_id, arrived_at, row_key, relay_ip, relay_port, returnvalue,
       server_machine_room, server_ip_prov, server_ip_city, server_ip_isp, s.ip IS NOT NULL AS listed
FROM relay_messages r
LEFT JOIN edition_lines s ON s.ip = r.relay_ip AND s.edition_at IS NULL
