WITH lists AS (
    SELECT edition_at, row_number() OVER in_time AS list_no, lead(edition_at) OVER in_time AS next_at
    FROM (SELECT NULL::timestamp AS edition_at UNION SELECT edition_at FROM edition_lines)
    WINDOW in_time AS (ORDER BY edition_at NULLS FIRST)
),
listed AS (
    SELECT s.*, list_no, next_at,
           list_no - row_number() OVER (
               PARTITION BY ip, server_machine_room, server_ip_prov, server_ip_city, server_ip_isp ORDER BY list_no
           ) AS run
    FROM servers_per_edition s JOIN lists l ON s.edition_at IS NOT DISTINCT FROM l.edition_at
),
versions AS (
    SELECT ip, server_machine_room, server_ip_prov, server_ip_city, server_ip_isp, run, max(list_no) AS last_no,
           first(edition_at ORDER BY list_no) AS valid_from, last(next_at ORDER BY list_no) AS valid_to
    FROM listed GROUP BY ALL
)
SELECT ip, (row_number() OVER (PARTITION BY ip ORDER BY last_no))::int AS version_no,
       server_machine_room, server_ip_prov, server_ip_city, server_ip_isp, valid_from, valid_to,
       CASE WHEN EXISTS (SELECT 1 FROM listed n WHERE n.ip = v.ip AND n.list_no = v.last_no + 1) THEN 'changed'
            WHEN valid_to IS NOT NULL THEN 'removed' END AS ended_by
FROM versions v
