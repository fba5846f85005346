SELECT hour_start, peer_id, count(*) AS messages, list_sort(list(DISTINCT isp_label)) AS isp_labels,
       first(isp_label ORDER BY uses DESC, isp_label) AS main_label,
       count(*) FILTER (isp_label <> previous) AS switches, count(DISTINCT $text(ip)) AS device_ips
FROM (SELECT *, count(*) OVER (PARTITION BY hour_start, peer_id, isp_label) AS uses,
             lag(isp_label) OVER (PARTITION BY hour_start, peer_id ORDER BY arrived_at, msg_id) AS previous
      FROM (SELECT *, date_trunc('hour', arrived_at) AS hour_start FROM device_reports))
GROUP BY hour_start, peer_id
HAVING count(DISTINCT isp_label) > 1
