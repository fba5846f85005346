WITH inner_counts AS (
    SELECT window_end, relay_ip, room, bad, count(*) AS n FROM windowed_records GROUP BY ALL
),
weighed AS (
    SELECT window_end, relay_ip, min(room) AS room, sum(n)::bigint AS weight
    FROM (SELECT * REPLACE (window_end + to_minutes(unnest(range(60))) AS window_end) FROM inner_counts)
    GROUP BY ALL HAVING bool_and(bad)
),
per_group AS (
    SELECT window_end, room, count(DISTINCT relay_ip) AS seen, count(DISTINCT relay_ip) FILTER (bad) AS seen_bad
    FROM inner_counts GROUP BY ALL
)
SELECT weighed.*, coalesce(seen, 0) AS room_servers, coalesce(seen_bad, 0) AS room_bad_servers,
       if(room_servers = room_bad_servers, 'room', 'ip') AS verdict
FROM weighed LEFT JOIN per_group USING (window_end, room)
