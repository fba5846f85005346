SELECT utc_day, coalesce($text(s.relay_ip), '') AS relay_ip,
       if(utc_day >= last_day - 2, 'detail', 'summary') AS tier,
       count(*) AS records, count(*) FILTER (bad) AS bad_records, count(DISTINCT $text(peer_id)) AS devices
FROM (SELECT *, max(utc_day) OVER () AS last_day FROM stored_records) s
GROUP BY ALL
