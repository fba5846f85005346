SELECT msg_id, arrived_at, row_key, payload
FROM device_reports
QUALIFY coalesce(lag(arrived_at) OVER (PARTITION BY row_key ORDER BY arrived_at, msg_id)
                 < arrived_at - INTERVAL 60 MINUTE, true)
