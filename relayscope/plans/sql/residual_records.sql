SELECT r.window_end, msg_id, relay_msg_id, peer_id, isp_label, relay_ip, room, bad
FROM (SELECT *, date_trunc('hour', arrived_at) + INTERVAL 1 HOUR AS window_end FROM rated_records) r
ANTI JOIN localize_faults a ON a.window_end = r.window_end AND a.kind = 'room' AND a.entity = r.room
ANTI JOIN localize_faults b ON b.window_end = r.window_end AND b.kind = 'ip' AND b.entity = r.relay_ip
WHERE room IS NOT NULL
