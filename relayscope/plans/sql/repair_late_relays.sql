SELECT t.row_key, r.msg_id AS relay_msg_id, r.relay_ip, r.relay_port, r.returnvalue,
       s.server_machine_room, s.server_ip_prov, s.server_ip_city, s.server_ip_isp
FROM ingest_records_stream t
JOIN relay_messages r ON r.row_key = t.row_key
LEFT JOIN load_server_info s ON s.ip = r.relay_ip
WHERE t.relay_ip IS NULL
QUALIFY row_number() OVER (PARTITION BY t.row_key ORDER BY r.arrived_at, r.msg_id) = 1
