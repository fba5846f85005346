SELECT window_end, peer_id, b.isp_label, a.records, b.records AS bad_records,
       a.isp_devices, b.isp_devices AS isp_bad_devices,
       CASE WHEN b.records = a.records AND b.isp_devices = a.isp_devices THEN 'isp'
            WHEN b.records = a.records AND b.isp_devices < a.isp_devices THEN 'cid' END AS verdict
FROM device_rollup b JOIN device_rollup a USING (window_end, peer_id)
WHERE b.subset = 'bad' AND a.subset = 'all'
