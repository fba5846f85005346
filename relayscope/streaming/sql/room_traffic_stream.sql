SELECT window_end, room, count(*) AS records, count(*) FILTER (bad) AS bad_records, avg(bad::int) AS bad_share,
       count(DISTINCT relay_ip) AS servers, avg(rate) AS mean_rate
FROM windowed_records
GROUP BY ALL
