-- Each record that has a room, once for each of the 60 windows that hold it.
SELECT batch_end + to_minutes(unnest(range(60))) AS window_end, peer_id, isp_label, relay_ip, room, rate, bad
FROM rated_records
WHERE room IS NOT NULL
