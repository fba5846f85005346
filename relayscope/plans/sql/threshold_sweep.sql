WITH scoped AS (
    SELECT {'threshold': threshold, 'hour': hour_start} AS scope, peer_id, isp_label, relay_ip, room,
           coalesce(rate > threshold::float, false) AS bad, false AS tolerant
    FROM (SELECT *, unnest(['0.25', '0.375', '0.5', '0.625', '0.75']) AS threshold FROM stored_records)
    WHERE $present(peer_id) AND $present(relay_ip) AND $present(room)
),
blamed AS (
    SELECT scope.threshold, kind, entity,
           bool_or(scope.threshold = '0.5') OVER (PARTITION BY scope.hour, kind, entity) AS usual
    FROM $two_stage_blame(scoped)
),
totals AS (
    SELECT threshold, kind, count(entity) AS blames, count(DISTINCT entity) AS entities, count(*) FILTER (usual) AS kept
    FROM (SELECT *, unnest(['room', 'ip', 'isp', 'cid']) AS kind
          FROM (SELECT unnest(['0.25', '0.375', '0.5', '0.625', '0.75']) AS threshold))
    LEFT JOIN blamed USING (threshold, kind)
    GROUP BY ALL
)
SELECT threshold, kind, blames, entities, blames - kept AS gained,
       max(if(threshold = '0.5', blames, 0)) OVER (PARTITION BY kind) - kept AS lost
FROM totals
