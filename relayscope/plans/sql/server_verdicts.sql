SELECT window_end, relay_ip, b.room, a.records, b.records AS bad_records,
       a.room_servers, b.room_servers AS room_bad_servers,
       CASE WHEN b.records = a.records AND b.room_servers = a.room_servers THEN 'room'
            WHEN b.records = a.records AND b.room_servers < a.room_servers THEN 'ip' END AS verdict
FROM server_rollup b JOIN server_rollup a USING (window_end, relay_ip)
WHERE b.subset = 'bad' AND a.subset = 'all'
