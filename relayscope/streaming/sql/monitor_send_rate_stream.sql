SELECT kind, entity, run_time || entity AS row_key, run_time, parent
FROM (SELECT *, strftime(window_end, '%Y-%m-%d %H:%M:%S') AS run_time FROM sliding_blame)
WHERE window_end = (SELECT max(batch_end) FROM tagged_arrivals)
