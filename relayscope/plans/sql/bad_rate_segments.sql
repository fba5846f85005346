WITH segments AS (
    SELECT app_id, client_type, public_ip_isp, public_ip_prov, server_machine_room,
           (5 - bit_count(grouping(app_id, client_type, public_ip_isp, public_ip_prov, server_machine_room)))::int
               AS depth,
           count(*) AS records, count(*) FILTER (bad) AS bad_records
    FROM stored_records
    GROUP BY CUBE (app_id, client_type, public_ip_isp, public_ip_prov, server_machine_room)
)
SELECT * EXCLUDE (all_records, all_bad), (bad_records / records) / (all_bad / all_records) AS lift
FROM (SELECT *, max(records) OVER () AS all_records, max(bad_records) OVER () AS all_bad FROM segments)
WHERE depth BETWEEN 1 AND 3
  AND depth = $present(app_id)::int + $present(client_type)::int + $present(public_ip_isp)::int
            + $present(public_ip_prov)::int + $present(server_machine_room)::int
  AND all_bad > 0 AND 100 * bad_records >= all_bad AND 2 * bad_records * all_records >= 3 * records * all_bad
