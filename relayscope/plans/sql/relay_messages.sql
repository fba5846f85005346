-- The valid relay messages, with their fields as written.
SELECT msg_id, $utc(m.arrived_at) AS arrived_at,
       date_trunc('minute', $utc(m.arrived_at)) + INTERVAL 1 MINUTE AS batch_end,
       p[1] || '-' || p[13] AS row_key, $event_time(p[13]) AS event_time,
       p[1] AS peer_id, p[2] AS relay_f1, p[3] AS relay_f2, p[4] AS relay_f3, p[5] AS relay_f4, p[6] AS relay_f5,
       p[7] AS relay_f6, p[8] AS relay_f7, p[9] AS relay_f8, p[10] AS returnvalue, p[11] AS relay_f10,
       p[12] AS relay_f11, p[13] AS time_ms, p[14] AS relay_f13, p[15] AS relay_f14, p[16] AS relay_f15,
       p[17] AS relay_f16, p[18] AS relay_f17, p[19] AS relay_f18, p[20] AS relay_f19, p[21] AS relay_f20,
       p[22] AS relay_f21, p[23] AS relay_ip, p[24] AS relay_port, p[25] AS relay_f24, p[26] AS relay_f25
FROM (SELECT *, string_split(payload, chr(1)) AS p FROM relay_log) m
WHERE $present(p[1]) AND $present(p[13]) AND $present(p[23])
