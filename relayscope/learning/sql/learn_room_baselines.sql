WITH hours AS (
    SELECT room, hour_start, count(*) AS records, avg(rate) AS mean_rate, utc_day = max(utc_day) OVER () AS judged
    FROM stored_records
    WHERE $present(room) AND rate IS NOT NULL
    GROUP BY room, hour_start, utc_day
),
norms AS (
    SELECT room, count(*) AS n, if(n >= 12, median(mean_rate), NULL) AS baseline, mad(mean_rate) AS spread
    FROM hours WHERE NOT judged GROUP BY room
)
SELECT room, hour_start, records, mean_rate, coalesce(n, 0) AS train_hours, baseline,
       baseline + 4.5 * spread AS upper_limit, mean_rate - upper_limit > 0.000001 AS unusual
FROM hours LEFT JOIN norms USING (room)
WHERE judged
