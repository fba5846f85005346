SELECT *,
       (SELECT count(*) FROM quarantine_messages q
        WHERE date_trunc('minute', q.arrived_at) + INTERVAL 1 MINUTE = m.batch_end) AS invalid_messages,
       (SELECT count(*) FROM join_publish_relay j WHERE j.batch_end = m.batch_end) AS joined_rows,
       (SELECT count(*) FROM localize_faults WHERE window_end = m.batch_end AND kind = 'room') AS rooms,
       (SELECT count(*) FROM localize_faults WHERE window_end = m.batch_end AND kind = 'ip') AS servers,
       (SELECT count(*) FROM localize_faults WHERE window_end = m.batch_end AND kind = 'isp') AS isps,
       (SELECT count(*) FROM localize_faults WHERE window_end = m.batch_end AND kind = 'cid') AS devices
FROM (SELECT batch_end, count(*) FILTER (log_name = 'publish') AS publish_messages,
             count(*) FILTER (log_name = 'relay') AS relay_messages
      FROM tagged_arrivals GROUP BY batch_end) m
