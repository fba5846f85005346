SELECT batch_end, peer_id, isp_label, relay_ip, room, count(*) AS records, count(*) FILTER (bad) AS bad_records
FROM rated_records
WHERE room IS NOT NULL
GROUP BY ALL
