WITH runs AS (
    SELECT kind, entity, min(window_end) AS first_window, max(window_end) AS last_window,
           count(*) AS windows, max(suspects) AS peak_suspects
    FROM (SELECT *, window_end - to_minutes(row_number() OVER (PARTITION BY kind, entity ORDER BY window_end)) AS run
          FROM localize_faults)
    GROUP BY kind, entity, run
)
SELECT *, (row_number() OVER in_time)::int AS episode_no,
       date_diff('minute', lag(last_window) OVER in_time, first_window) - 1 AS quiet_minutes
FROM runs
WINDOW in_time AS (PARTITION BY kind, entity ORDER BY first_window)
