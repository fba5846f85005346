SELECT msg_id, arrived_at, row_key, event_time,
       $text(peer_id) AS peer_id, $text(relay_f1) AS relay_f1, $text(relay_f2) AS relay_f2,
       $text(relay_f3) AS relay_f3, $text(relay_f4) AS relay_f4, $text(relay_f5) AS relay_f5,
       $text(relay_f6) AS relay_f6, $text(relay_f7) AS relay_f7, $text(relay_f8) AS relay_f8,
       $text(returnvalue) AS returnvalue, $text(relay_f10) AS relay_f10, $text(relay_f11) AS relay_f11,
       $text(time_ms) AS time_ms, $text(relay_f13) AS relay_f13, $text(relay_f14) AS relay_f14,
       $text(relay_f15) AS relay_f15, $text(relay_f16) AS relay_f16, $text(relay_f17) AS relay_f17,
       $text(relay_f18) AS relay_f18, $text(relay_f19) AS relay_f19, $text(relay_f20) AS relay_f20,
       $text(relay_f21) AS relay_f21, $text(relay_ip) AS relay_ip, $text(relay_port) AS relay_port,
       $text(relay_f24) AS relay_f24, $text(relay_f25) AS relay_f25
FROM relay_messages
