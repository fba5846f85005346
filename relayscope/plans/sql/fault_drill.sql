WITH paths AS (
    SELECT DISTINCT hour_start, peer_id, isp_label, relay_ip, room FROM stored_records
    WHERE $present(peer_id) AND $present(relay_ip) AND $present(room)
),
drills AS MATERIALIZED (
    SELECT *, row_number() OVER () AS scope
    FROM (SELECT DISTINCT hour_start, unnest(['room', 'ip', 'isp', 'cid']) AS kind,
                 unnest([room, relay_ip, isp_label, peer_id]) AS entity FROM paths)
),
scoped AS (
    SELECT scope, peer_id, isp_label, relay_ip, room, false AS tolerant,
           entity = CASE kind WHEN 'room' THEN room WHEN 'ip' THEN relay_ip WHEN 'isp' THEN isp_label ELSE peer_id END
               AS bad
    FROM drills JOIN paths USING (hour_start)
),
outcomes AS (
    SELECT d.*, b.kind AS blamed_kind, b.kind = d.kind AND b.entity = d.entity AS hit
    FROM drills d LEFT JOIN $two_stage_blame(scoped) b USING (scope)
)
SELECT hour_start, kind, count(DISTINCT scope) AS drills, count(*) FILTER (hit) AS found,
       count(*) FILTER (blamed_kind IS NULL) AS silent,
       count(*) FILTER (NOT hit AND blamed_kind = 'room') AS wrong_rooms,
       count(*) FILTER (NOT hit AND blamed_kind = 'ip') AS wrong_servers,
       count(*) FILTER (NOT hit AND blamed_kind = 'isp') AS wrong_isps,
       count(*) FILTER (NOT hit AND blamed_kind = 'cid') AS wrong_devices,
       found / count(DISTINCT scope) AS blame_recall, found / nullif(count(blamed_kind), 0) AS blame_precision
FROM outcomes
GROUP BY hour_start, kind
