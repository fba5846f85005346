WITH RECURSIVE bad_links AS (
    SELECT utc_day, peer_id, relay_ip FROM stored_records
    WHERE $present(peer_id) AND $present(relay_ip)
    GROUP BY ALL HAVING bool_and(bad)
),
arcs AS (
    SELECT utc_day, 'device' AS node_type, peer_id AS node, 'server' AS next_type, relay_ip AS next_node FROM bad_links
    UNION ALL
    SELECT utc_day, 'server', relay_ip, 'device', peer_id FROM bad_links
),
reached AS (
    SELECT utc_day, 'server' AS node_type, relay_ip AS node, relay_ip AS origin FROM bad_links
    UNION
    SELECT utc_day, next_type, next_node, origin FROM reached JOIN arcs USING (utc_day, node_type, node)
)
SELECT utc_day, node_type, node, cluster_id,
       count(*) FILTER (node_type = 'server') OVER cluster AS cluster_servers,
       count(*) FILTER (node_type = 'device') OVER cluster AS cluster_devices, links
FROM (SELECT utc_day, node_type, node, min(origin) AS cluster_id FROM reached GROUP BY ALL)
JOIN (SELECT utc_day, node_type, node, count(*) AS links FROM arcs GROUP BY ALL) USING (utc_day, node_type, node)
WINDOW cluster AS (PARTITION BY utc_day, cluster_id)
