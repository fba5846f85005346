SELECT row_key, relay_ip,
       if(s.ip IS NULL, r.server_machine_room, s.server_machine_room) AS server_machine_room,
       if(s.ip IS NULL, r.server_ip_prov, s.server_ip_prov) AS server_ip_prov,
       if(s.ip IS NULL, r.server_ip_city, s.server_ip_city) AS server_ip_city,
       if(s.ip IS NULL, r.server_ip_isp, s.server_ip_isp) AS server_ip_isp,
       s.ip IS NOT NULL AS repaired
FROM record_store r
LEFT JOIN (SELECT * FROM servers_per_edition WHERE server_machine_room IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY ip ORDER BY edition_at DESC NULLS LAST) = 1) s ON s.ip = relay_ip
WHERE $present(relay_ip) AND NOT $present(r.server_machine_room)
