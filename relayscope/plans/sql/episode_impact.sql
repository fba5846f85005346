WITH covered AS (
    SELECT kind, entity, first_window, last_window, peer_id, session_id, $int(viewers) AS viewers, bad
    FROM (SELECT *, unnest(['room', 'ip', 'isp', 'cid']) AS kind, unnest([room, relay_ip, isp_label, peer_id]) AS entity
          FROM rated_records WHERE room IS NOT NULL)
    JOIN blame_episodes USING (kind, entity)
    WHERE arrived_at >= first_window - INTERVAL 60 MINUTE AND arrived_at < last_window
),
audiences AS (
    SELECT kind, entity, first_window, count(*) AS sessions, sum(audience) AS viewers
    FROM (SELECT kind, entity, first_window, peer_id, session_id, greatest(coalesce(max(viewers), 0), 0) AS audience
          FROM covered WHERE bad AND $present(session_id) GROUP BY ALL)
    GROUP BY ALL
),
totals AS (
    SELECT kind, entity, first_window, last_window, count(*) AS records, count(*) FILTER (bad) AS bad_records,
           count(DISTINCT peer_id) FILTER (bad) AS devices
    FROM covered GROUP BY ALL
)
SELECT totals.*, coalesce(sessions, 0) AS sessions, coalesce(viewers, 0)::bigint AS viewers
FROM totals LEFT JOIN audiences USING (kind, entity, first_window)
