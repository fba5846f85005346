SELECT row_key, 'cf' AS family,
       CASE field WHEN 'session_id' THEN 'session' WHEN 'time_ms' THEN 'timestamp' ELSE field END AS qualifier,
       cell_value, $utc(written_at) AS written_at
FROM record_store UNPIVOT (cell_value FOR field IN (COLUMNS(* EXCLUDE (row_key, written_at))))
