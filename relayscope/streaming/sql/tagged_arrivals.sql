-- The batch of every message of both logs, valid or not.
SELECT log_name, date_trunc('minute', $utc(arrived_at)) + INTERVAL 1 MINUTE AS batch_end
FROM (SELECT 'publish' AS log_name, arrived_at FROM publish_log UNION ALL SELECT 'relay', arrived_at FROM relay_log)
