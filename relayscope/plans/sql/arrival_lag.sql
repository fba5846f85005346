WITH hours AS (
    SELECT log_name, date_trunc('hour', arrived_at) AS hour_start, count(*) AS messages,
           count(*) - count(lag) AS no_event_time, count(*) FILTER (lag < -60000) AS ahead,
           count(*) FILTER (lag > 60000) AS late, list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS lags
    FROM (SELECT 'publish' AS log_name, arrived_at, epoch_us(arrived_at) // 1000 - epoch_ms(event_time) AS lag
          FROM device_reports
          UNION ALL
          SELECT 'relay', arrived_at, epoch_us(arrived_at) // 1000 - epoch_ms(event_time) FROM relay_messages)
    GROUP BY ALL
)
SELECT * EXCLUDE (lags), lags[(50 * len(lags) + 99) // 100] AS p50_ms, lags[(95 * len(lags) + 99) // 100] AS p95_ms,
       lags[(99 * len(lags) + 99) // 100] AS p99_ms, lags[-1] AS max_ms
FROM hours
