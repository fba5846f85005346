SELECT msg_id, arrived_at, row_key, event_time, isp_label,
       $text(peer_id) AS peer_id, $text(app_id) AS app_id, $int(beat) AS beat, $int(bitrate) AS bitrate,
       $text(broker) AS broker, $int(client_type) AS client_type,
       CASE WHEN strftime(created, '%Y-%m-%d %H:%M:%S') = create_at AND year(created) > 0 THEN created END AS create_at,
       $int(framerate) AS framerate, $text(geoip) AS geoip, $text(host) AS host, $text(input_type) AS input_type,
       $text(ip) AS ip, $int(log_len) AS log_len, $text(log_type) AS log_type, $int(msg_cmd) AS msg_cmd,
       $int(port) AS port, $text(public_ip_area) AS public_ip_area, $text(public_ip_cc) AS public_ip_cc,
       $text(public_ip_city) AS public_ip_city, $text(public_ip_code) AS public_ip_code,
       $text(public_ip_continent) AS public_ip_continent, $text(public_ip_country) AS public_ip_country,
       $text(public_ip_en) AS public_ip_en, $text(public_ip_isp) AS public_ip_isp,
       $double(public_ip_latitude) AS public_ip_latitude, $double(public_ip_longitude) AS public_ip_longitude,
       $text(public_ip_prov) AS public_ip_prov, rate AS send_rate, $int(send_time) AS send_time,
       $text(session_id) AS session_id, $text(tags) AS tags, $int(time_toal) AS time_toal,
       $text(time_ms) AS time_ms, $int(viewers) AS viewers, $int(wait_time) AS wait_time
FROM (SELECT *, try_strptime(create_at, '%Y-%m-%d %H:%M:%S') AS created FROM device_reports)
