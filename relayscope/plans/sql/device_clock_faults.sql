SELECT *, CASE reports WHEN no_event_time THEN 'unset' WHEN late THEN 'behind' WHEN ahead THEN 'ahead'
               ELSE 'occasional' END AS diagnosis
FROM (SELECT peer_id, count(*) AS reports, count(*) FILTER (event_time IS NULL) AS no_event_time,
             count(*) FILTER (event_time < arrived_at - INTERVAL 10 MINUTE) AS late,
             count(*) FILTER (event_time > arrived_at + INTERVAL 10 MINUTE) AS ahead,
             max(epoch_ms(event_time) - epoch_us(arrived_at) // 1000) AS offset_ms
      FROM device_reports GROUP BY peer_id)
WHERE no_event_time + late + ahead > 0
