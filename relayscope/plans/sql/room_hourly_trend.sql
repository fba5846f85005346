WITH hours AS (
    SELECT room, hour_start, count(*) AS records, count(*) FILTER (bad) AS bad_records, avg(bad::int) AS bad_share
    FROM stored_records WHERE $present(room) GROUP BY ALL
)
SELECT *,
       (SELECT sum(o.bad_records) / sum(o.records) FROM hours o
        WHERE o.room = h.room AND o.hour_start >= h.hour_start - INTERVAL 24 HOUR AND o.hour_start < h.hour_start)
           AS trailing_share,
       (SELECT o.bad_share FROM hours o
        WHERE o.room = h.room AND o.hour_start = h.hour_start - INTERVAL 24 HOUR) AS day_before_share
FROM hours h
