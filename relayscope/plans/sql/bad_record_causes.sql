WITH causes AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start,
           CASE WHEN relay_ip IS NULL THEN 'no_relay' WHEN room IS NULL THEN 'no_room'
                ELSE coalesce(a.kind, b.kind, c.kind, d.kind, 'unexplained') END AS cause,
           count(*) AS bad_records, count(DISTINCT peer_id) AS devices
    FROM rated_records
    LEFT JOIN localize_faults a ON a.window_end = batch_end AND a.kind = 'room' AND a.entity = room
    LEFT JOIN localize_faults b ON b.window_end = batch_end AND b.kind = 'ip' AND b.entity = relay_ip
    LEFT JOIN localize_faults c ON c.window_end = batch_end AND c.kind = 'isp' AND c.entity = isp_label
    LEFT JOIN localize_faults d ON d.window_end = batch_end AND d.kind = 'cid' AND d.entity = peer_id
    WHERE bad
    GROUP BY ALL
)
SELECT *, bad_records / sum(bad_records) OVER (PARTITION BY hour_start) AS hour_share FROM causes
