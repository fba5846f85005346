-- The lines of every edition of the server list; the first list has no edition_at.
SELECT edition_at, payload, p[1] AS ip,
       p[2] AS server_machine_room, p[3] AS server_ip_prov, p[4] AS server_ip_city, p[5] AS server_ip_isp
FROM (SELECT $utc(edition_at) AS edition_at, payload, string_split(payload, chr(1)) AS p FROM server_editions
      UNION ALL
      SELECT NULL, payload, string_split(payload, chr(1)) FROM server_info)
