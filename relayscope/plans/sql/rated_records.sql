-- The joined records with their ISP label, room and verdict on the send rate.
SELECT *, public_ip_isp || '-' || public_ip_prov || '-' || public_ip_city AS isp_label,
       $text(server_machine_room) AS room, $float(send_rate) AS rate, coalesce(rate > 0.5, false) AS bad
FROM join_publish_relay
