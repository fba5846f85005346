WITH minutes AS (
    SELECT *, coalesce(wholly_bad AND lag(wholly_bad) OVER in_time
                       AND lag(batch_end) OVER in_time >= batch_end - INTERVAL 60 MINUTE, false) AS goes_on
    FROM (SELECT relay_ip, batch_end, count(*) AS n, bool_and(bad) AS wholly_bad
          FROM rated_records WHERE room IS NOT NULL GROUP BY ALL)
    WINDOW in_time AS (PARTITION BY relay_ip ORDER BY batch_end)
),
outages AS (
    SELECT relay_ip, min(batch_end) AS first_batch, max(batch_end) AS last_batch, sum(n)::bigint AS bad_records
    FROM (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY relay_ip ORDER BY batch_end) AS run FROM minutes)
    WHERE wholly_bad
    GROUP BY relay_ip, run
)
SELECT *, date_diff('minute', first_batch, blamed_at) AS delay_minutes
FROM (SELECT *, (SELECT min(window_end) FROM server_verdicts v
                 WHERE v.relay_ip = o.relay_ip AND verdict IS NOT NULL
                   AND window_end BETWEEN first_batch AND last_batch + INTERVAL 59 MINUTE) AS blamed_at
      FROM outages o)
