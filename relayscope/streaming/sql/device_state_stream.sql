SELECT peer_id, msg_id AS last_msg_id, event_time, $text(ip) AS ip, isp_label, $text(session_id) AS session_id,
       rate AS send_rate, count(*) OVER device AS reports, count(*) FILTER (bad) OVER device AS bad_reports,
       min(arrived_at) OVER device AS first_seen, max(arrived_at) OVER device AS last_seen
FROM device_reports
WINDOW device AS (PARTITION BY peer_id)
QUALIFY row_number() OVER (device ORDER BY event_time DESC NULLS LAST, arrived_at DESC, msg_id DESC) = 1
