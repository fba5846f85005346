-- The blame rule, for each scope of the given records by itself.
WITH first_suspects AS (
    SELECT scope, relay_ip, min(room) AS room, count(*) AS n, count(*) FILTER (bad) AS b
    FROM @ GROUP BY scope, tolerant, relay_ip
    HAVING if(tolerant, n >= 5 AND 10 * b >= 9 * n, b = n)
),
first_groups AS (
    SELECT scope, room, count(*) AS n, count(*) FILTER (bad) AS b,
           count(DISTINCT relay_ip) = count(DISTINCT relay_ip) FILTER (bad) AS failing
    FROM @ GROUP BY scope, room
),
first_blame AS (
    SELECT scope, if(failing, 'room', 'ip') AS kind, if(failing, room, relay_ip) AS entity,
           if(failing, NULL, room) AS parent, if(failing, g.n, s.n) AS records,
           if(failing, g.b, s.b) AS bad_records, count(*) AS suspects
    FROM first_suspects s JOIN first_groups g USING (scope, room) GROUP BY ALL
),
rest AS (
    SELECT r.* FROM @ r
    ANTI JOIN first_blame a ON a.scope = r.scope AND a.kind = 'room' AND a.entity = r.room
    ANTI JOIN first_blame b ON b.scope = r.scope AND b.kind = 'ip' AND b.entity = r.relay_ip
),
second_suspects AS (
    SELECT scope, peer_id, min(isp_label) AS isp_label, count(*) AS n, count(*) FILTER (bad) AS b
    FROM rest GROUP BY scope, tolerant, peer_id
    HAVING if(tolerant, n >= 5 AND 10 * b >= 9 * n, b = n)
),
second_groups AS (
    SELECT scope, isp_label, count(*) AS n, count(*) FILTER (bad) AS b,
           count(DISTINCT peer_id) = count(DISTINCT peer_id) FILTER (bad) AS failing
    FROM rest GROUP BY scope, isp_label
),
second_blame AS (
    SELECT scope, if(failing, 'isp', 'cid') AS kind, if(failing, isp_label, peer_id) AS entity,
           if(failing, NULL, isp_label) AS parent, if(failing, g.n, s.n) AS records,
           if(failing, g.b, s.b) AS bad_records, count(*) AS suspects
    FROM second_suspects s JOIN second_groups g USING (scope, isp_label) GROUP BY ALL
)
SELECT * FROM first_blame UNION ALL SELECT * FROM second_blame
