WITH scoped AS (
    SELECT {'length': length, 'ends': batch_end + to_minutes(unnest(range(length)))} AS scope,
           peer_id, isp_label, relay_ip, room, bad, false AS tolerant
    FROM (SELECT *, unnest([15, 30, 60, 120]) AS length FROM rated_records WHERE room IS NOT NULL)
),
blamed AS (
    SELECT scope.length AS window_minutes, kind, entity, scope.ends AS window_end,
           scope.ends - to_minutes(row_number() OVER in_time) AS run
    FROM $two_stage_blame(scoped)
    WINDOW in_time AS (PARTITION BY scope.length, kind, entity ORDER BY scope.ends)
)
SELECT window_minutes, kind, entity, count(*) AS windows, count(DISTINCT run) AS episodes,
       min(window_end) AS first_window, max(window_end) AS last_window
FROM blamed
GROUP BY ALL
