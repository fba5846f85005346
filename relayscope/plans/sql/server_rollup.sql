WITH subsets AS (SELECT *, unnest(if(bad, ['all', 'bad'], ['all'])) AS subset FROM windowed_records),
per_member AS (
    SELECT window_end, subset, relay_ip, count(*) AS records, min(room) AS room FROM subsets GROUP BY ALL
),
per_group AS (SELECT window_end, subset, room, count(DISTINCT relay_ip) AS room_servers FROM subsets GROUP BY ALL)
SELECT * FROM per_member JOIN per_group USING (window_end, subset, room)
