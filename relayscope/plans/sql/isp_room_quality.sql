WITH routes AS (
    SELECT public_ip_isp, room, count(*) AS records, count(*) FILTER (bad) AS bad_records,
           count(*) FILTER ($text(server_ip_isp) <> public_ip_isp) AS cross_network_records, avg(rate) AS mean_rate
    FROM stored_records
    WHERE $present(public_ip_isp) AND $present(room)
    GROUP BY public_ip_isp, room
)
SELECT *, bad_records / records AS bad_share,
       (SELECT sum(o.bad_records) / sum(o.records) FROM routes o
        WHERE o.public_ip_isp = r.public_ip_isp AND o.room <> r.room) AS isp_elsewhere_share,
       (SELECT sum(o.bad_records) / sum(o.records) FROM routes o
        WHERE o.public_ip_isp <> r.public_ip_isp AND o.room = r.room) AS room_others_share
FROM routes r
