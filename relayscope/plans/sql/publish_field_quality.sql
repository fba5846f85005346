WITH cells AS (
    SELECT utc_day, piece::int AS piece, p[piece + 1] AS cell,
           CASE WHEN cell IS NULL THEN 'absent' WHEN cell = '' THEN 'blank' WHEN cell = 'null' THEN 'null_text'
                WHEN piece IN (2, 3, 5, 7, 12, 14, 15, 28, 31, 33, 34) AND $int(cell) IS NULL THEN 'unreadable'
                WHEN piece IN (24, 25) AND $double(cell) IS NULL THEN 'unreadable'
                WHEN piece = 27 AND $float(cell) IS NULL THEN 'unreadable'
                ELSE 'usable' END AS state
    FROM (SELECT $utc(arrived_at)::date AS utc_day, string_split(payload, chr(1)) AS p, unnest(range(35)) AS piece
          FROM publish_log)
)
SELECT utc_day, piece, [
       'peer_id', 'app_id', 'beat', 'bitrate', 'broker', 'client_type', 'create_at', 'framerate', 'geoip',
       'host', 'input_type', 'ip', 'log_len', 'log_type', 'msg_cmd', 'port', 'public_ip_area', 'public_ip_cc',
       'public_ip_city', 'public_ip_code', 'public_ip_continent', 'public_ip_country', 'public_ip_en',
       'public_ip_isp', 'public_ip_latitude', 'public_ip_longitude', 'public_ip_prov', 'send_rate', 'send_time',
       'session_id', 'tags', 'time_toal', 'time_ms', 'viewers', 'wait_time'
       ][piece + 1] AS field_name,
       count(*) FILTER (state = 'absent') AS absent, count(*) FILTER (state = 'blank') AS blank,
       count(*) FILTER (state = 'null_text') AS null_text, count(*) FILTER (state = 'unreadable') AS unreadable,
       count(*) FILTER (state = 'usable') AS usable, count(DISTINCT cell) FILTER (state = 'usable') AS distinct_values,
       (max(length(cell)) FILTER (state = 'usable'))::int AS longest
FROM cells
GROUP BY utc_day, piece
