WITH clock AS (SELECT max(batch_end) AS window_end FROM tagged_arrivals HAVING count(*) > 0),
seen AS (
    SELECT room, relay_ip, isp_label, peer_id, true AS live, bad FROM windowed_records JOIN clock USING (window_end)
    UNION ALL
    SELECT server_machine_room, relay_ip, concat(public_ip_isp, '-', public_ip_prov, '-', public_ip_city), peer_id,
           false, false
    FROM ingest_records_stream WHERE $present(peer_id) AND $present(relay_ip) AND $present(server_machine_room)
)
SELECT window_end, kind, group_name, count(DISTINCT member) FILTER (live) AS members,
       count(DISTINCT member) FILTER (bad) AS bad_members, count(DISTINCT member) FILTER (NOT live) AS stored_members
FROM clock, (SELECT 'room' AS kind, room AS group_name, relay_ip AS member, live, bad FROM seen
             UNION ALL SELECT 'isp', isp_label, peer_id, live, bad FROM seen)
GROUP BY ALL
