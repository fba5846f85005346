-- Each edition of the server list, reduced to one row per server.
SELECT edition_at, ip,
       $text(l.server_machine_room) AS server_machine_room, $text(l.server_ip_prov) AS server_ip_prov,
       $text(l.server_ip_city) AS server_ip_city, $text(l.server_ip_isp) AS server_ip_isp,
       count(*) OVER server AS listings, count(DISTINCT $text(l.server_machine_room)) OVER server AS rooms
FROM edition_lines l
WHERE $present(ip)
WINDOW server AS (PARTITION BY edition_at, ip)
QUALIFY row_number() OVER (server ORDER BY NOT $present(l.server_machine_room), payload) = 1
