SELECT *, records / sum(records) OVER whole_room AS room_share,
       (bad_records / records) / nullif(sum(bad_records) OVER whole_room / sum(records) OVER whole_room, 0) AS bad_lift
FROM (SELECT room, coalesce($text(s.returnvalue), '') AS returnvalue, count(*) AS records,
             count(*) FILTER (bad) AS bad_records, count(DISTINCT relay_ip) AS servers
      FROM stored_records s WHERE $present(relay_ip) AND $present(room) GROUP BY ALL)
WINDOW whole_room AS (PARTITION BY room)
