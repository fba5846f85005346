WITH writes AS (
    SELECT * REPLACE ($utc(written_at) AS written_at), 0 AS turn FROM record_store
    UNION ALL BY NAME
    SELECT * EXCLUDE (msg_id, relay_msg_id, arrived_at, batch_end), batch_end AS written_at,
           row_number() OVER (
               ORDER BY arrived_at, msg_id, relay_msg_id NULLS FIRST, server_machine_room NULLS FIRST,
                        server_ip_prov NULLS FIRST, server_ip_city NULLS FIRST, server_ip_isp NULLS FIRST
           ) AS turn
    FROM join_publish_relay
)
-- arg_max passes over nulls, so each cell keeps its last value.
SELECT row_key, arg_max(COLUMNS(* EXCLUDE (row_key, turn)), turn) FROM writes GROUP BY row_key
