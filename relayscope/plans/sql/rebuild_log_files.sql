WITH pieces AS (
    SELECT 'publish' AS log_name, cells[:35] AS p
    FROM (SELECT list_value(*COLUMNS(* EXCLUDE (row_key, written_at))) AS cells FROM record_store)
    UNION ALL
    SELECT 'relay', [CASE i WHEN 0 THEN peer_id WHEN 9 THEN returnvalue WHEN 12 THEN time_ms
                            WHEN 22 THEN relay_ip WHEN 23 THEN relay_port END FOR i IN range(26)]
    FROM record_store WHERE $present(relay_ip)
)
SELECT log_name,
       regexp_replace(array_to_string([concat(piece, chr(1)) FOR piece IN p], ''), '[\r\n]', '', 'g') AS payload
FROM pieces
