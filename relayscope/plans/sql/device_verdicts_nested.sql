WITH inner_counts AS (
    SELECT window_end, peer_id, isp_label, bad, count(*) AS n
    FROM $left_after_verdicts(server_verdicts_nested) GROUP BY ALL
),
weighed AS (
    SELECT window_end, peer_id, min(isp_label) AS isp_label, sum(n)::bigint AS weight
    FROM (SELECT * REPLACE (window_end + to_minutes(unnest(range(60))) AS window_end) FROM inner_counts)
    GROUP BY ALL HAVING bool_and(bad)
),
per_group AS (
    SELECT window_end, isp_label, count(DISTINCT peer_id) AS seen, count(DISTINCT peer_id) FILTER (bad) AS seen_bad
    FROM inner_counts GROUP BY ALL
)
SELECT weighed.*, coalesce(seen, 0) AS isp_devices, coalesce(seen_bad, 0) AS isp_bad_devices,
       if(isp_devices = isp_bad_devices, 'isp', 'cid') AS verdict
FROM weighed LEFT JOIN per_group USING (window_end, isp_label)
