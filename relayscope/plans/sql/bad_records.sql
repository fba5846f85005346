SELECT msg_id, relay_msg_id, batch_end, peer_id, isp_label, relay_ip, room, rate AS send_rate
FROM rated_records
WHERE bad
