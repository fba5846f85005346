SELECT log_name, msg_id, $utc(arrived_at) AS arrived_at,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN len(p) < needed THEN 'short'
            WHEN NOT $present(p[1]) THEN 'no_device'
            WHEN NOT $present(p[time_piece]) THEN 'no_time'
            WHEN log_name = 'relay' AND NOT $present(p[23]) THEN 'no_server' END AS reason,
       if(reason = 'empty', 0, len(p))::int AS pieces, payload
FROM (SELECT 'publish' AS log_name, 33 AS needed, 33 AS time_piece, *, string_split(payload, chr(1)) AS p
      FROM publish_log
      UNION ALL
      SELECT 'relay', 23, 13, *, string_split(payload, chr(1)) FROM relay_log)
WHERE reason IS NOT NULL
