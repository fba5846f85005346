WITH subsets AS (
    SELECT *, unnest(if(bad, ['all', 'bad'], ['all'])) AS subset FROM $left_after_verdicts(server_verdicts)
),
per_member AS (
    SELECT window_end, subset, peer_id, count(*) AS records, min(isp_label) AS isp_label FROM subsets GROUP BY ALL
),
per_group AS (SELECT window_end, subset, isp_label, count(DISTINCT peer_id) AS isp_devices FROM subsets GROUP BY ALL)
SELECT * FROM per_member JOIN per_group USING (window_end, subset, isp_label)
