SELECT relay_ip, last_seen, back_at, length_us // 1000000 AS silent_seconds
FROM (SELECT *, lead(last_seen) OVER (PARTITION BY relay_ip ORDER BY last_seen) AS back_at,
             epoch_us(coalesce(back_at, max(last_seen) OVER ())) - epoch_us(last_seen) AS length_us
      FROM (SELECT DISTINCT relay_ip, arrived_at AS last_seen FROM relay_messages))
WHERE length_us > 3600000000
