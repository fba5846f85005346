SELECT earlier.room AS from_room, later.room AS to_room, count(*) AS handovers,
       count(*) FILTER (earlier.bad AND NOT later.bad) AS cured,
       count(*) FILTER (later.bad AND NOT earlier.bad) AS spoiled,
       avg(earlier.rate) AS mean_rate_before, avg(later.rate) AS mean_rate_after
FROM (SELECT struct_pack(relay_ip, room, rate, bad) AS later,
             lag(later) OVER (PARTITION BY peer_id, session_id ORDER BY event_time, row_key) AS earlier
      FROM stored_records
      WHERE event_time IS NOT NULL AND rate IS NOT NULL
        AND $present(peer_id) AND $present(session_id) AND $present(relay_ip) AND $present(room))
WHERE earlier.relay_ip <> later.relay_ip
GROUP BY ALL
