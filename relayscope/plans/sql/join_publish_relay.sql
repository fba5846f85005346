SELECT p.msg_id, r.msg_id AS relay_msg_id, p.arrived_at, p.batch_end, p.row_key,
       p.peer_id, p.app_id, p.beat, p.bitrate, p.broker, p.client_type, p.create_at, p.framerate, p.geoip,
       p.host, p.input_type, p.ip, p.log_len, p.log_type, p.msg_cmd, p.port, p.public_ip_area, p.public_ip_cc,
       p.public_ip_city, p.public_ip_code, p.public_ip_continent, p.public_ip_country, p.public_ip_en,
       p.public_ip_isp, p.public_ip_latitude, p.public_ip_longitude, p.public_ip_prov, p.send_rate, p.send_time,
       p.session_id, p.tags, p.time_toal, p.time_ms, p.viewers, p.wait_time,
       r.relay_ip, r.relay_port, r.returnvalue,
       s.server_machine_room, s.server_ip_prov, s.server_ip_city, s.server_ip_isp
FROM device_reports p
LEFT JOIN relay_messages r ON r.row_key = p.row_key AND r.batch_end = p.batch_end
LEFT JOIN edition_lines s ON s.ip = r.relay_ip AND s.edition_at IS NULL
