SELECT utc_day, depth,
       if(depth >= 1, coalesce($text(s.public_ip_isp), ''), NULL) AS public_ip_isp,
       if(depth >= 2, coalesce($text(s.public_ip_prov), ''), NULL) AS public_ip_prov,
       if(depth >= 3, coalesce($text(s.public_ip_city), ''), NULL) AS public_ip_city,
       count(*) AS records, count(*) FILTER (bad) AS bad_records, count(DISTINCT $text(peer_id)) AS devices,
       avg(rate) AS mean_rate
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM stored_records) s
GROUP BY ALL
