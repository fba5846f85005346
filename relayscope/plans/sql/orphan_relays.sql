SELECT r.msg_id AS relay_msg_id, r.arrived_at, r.row_key, r.relay_ip, p.msg_id AS publish_msg_id,
       epoch_us(r.arrived_at) - epoch_us(p.arrived_at) AS gap_us
FROM relay_messages r
ANTI JOIN device_reports paired ON paired.row_key = r.row_key AND paired.batch_end = r.batch_end
LEFT JOIN device_reports p ON p.row_key = r.row_key
QUALIFY row_number() OVER (PARTITION BY r.msg_id ORDER BY abs(gap_us), p.arrived_at, p.msg_id) = 1
