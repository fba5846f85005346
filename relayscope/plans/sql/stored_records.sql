-- The stored records with the values that reports derive from them.
SELECT *, server_machine_room AS room, $float(send_rate) AS rate, coalesce(rate > 0.5, false) AS bad,
       concat(public_ip_isp, '-', public_ip_prov, '-', public_ip_city) AS isp_label,
       $event_time(time_ms) AS event_time,
       $utc(written_at)::date AS utc_day, date_trunc('hour', $utc(written_at)) AS hour_start
FROM record_store
