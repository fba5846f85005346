WITH placed AS (
    SELECT ip, server_machine_room AS room, nullif(regexp_extract(ip, '^([0-9]+\.){3}'), '') AS subnet
    FROM load_server_info WHERE server_machine_room IS NOT NULL
),
guesses AS (
    SELECT *,
           (SELECT room FROM stored_records s WHERE s.relay_ip = t.relay_ip AND $present(room)
            ORDER BY written_at DESC, row_key DESC LIMIT 1) AS by_history,
           (SELECT room FROM placed WHERE starts_with(t.relay_ip, subnet)
            GROUP BY room ORDER BY count(*) DESC, room LIMIT 1) AS by_subnet
    FROM (SELECT relay_ip, count(*) AS messages FROM relay_messages GROUP BY ALL) t
    WHERE relay_ip NOT IN (SELECT ip FROM placed)
)
SELECT relay_ip, messages, coalesce(by_history, by_subnet) AS room,
       CASE WHEN by_history IS NOT NULL THEN 'history' WHEN by_subnet IS NOT NULL THEN 'subnet' END AS basis
FROM guesses
