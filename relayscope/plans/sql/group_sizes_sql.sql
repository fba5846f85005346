SELECT window_end, kind, group_name,
       count(DISTINCT member) AS members, count(DISTINCT member) FILTER (bad) AS bad_members
FROM (SELECT window_end, 'room' AS kind, room AS group_name, relay_ip AS member, bad FROM windowed_records
      UNION ALL
      SELECT window_end, 'isp', isp_label, peer_id, bad FROM windowed_records)
GROUP BY ALL
