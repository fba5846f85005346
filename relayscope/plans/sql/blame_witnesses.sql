WITH meetings AS (
    SELECT hour_start, unnest(['room', 'ip', 'isp', 'cid']) AS kind,
           unnest([room, relay_ip, isp_label, peer_id]) AS entity,
           unnest([peer_id, peer_id, relay_ip, relay_ip]) AS witness, bad
    FROM stored_records
    WHERE $present(peer_id) AND $present(relay_ip) AND $present(room)
),
weighed AS (
    SELECT *, EXISTS (SELECT 1 FROM meetings o
                      WHERE o.hour_start = m.hour_start AND o.kind = m.kind AND o.witness = m.witness
                        AND o.entity <> m.entity AND NOT o.bad) AS sound
    FROM meetings m SEMI JOIN localize_from_store USING (hour_start, kind, entity)
)
SELECT hour_start, kind, entity, count(*) AS records, count(*) FILTER (bad) AS bad_records,
       count(DISTINCT witness) FILTER (bad) AS witnesses,
       count(DISTINCT witness) FILTER (bad AND sound) AS sound_witnesses
FROM weighed
GROUP BY ALL
