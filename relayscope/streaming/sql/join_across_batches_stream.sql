SELECT p.msg_id, r.msg_id AS relay_msg_id, p.row_key, r.relay_ip,
       epoch_us(r.arrived_at) - epoch_us(p.arrived_at) AS gap_us, r.batch_end = p.batch_end AS same_batch
FROM device_reports p
LEFT JOIN relay_messages r
  ON r.row_key = p.row_key AND abs(epoch_us(r.arrived_at) - epoch_us(p.arrived_at)) <= 600000000
