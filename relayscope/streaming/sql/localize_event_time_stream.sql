WITH scoped AS (
    SELECT date_trunc('minute', p.event_time) + to_minutes(unnest(range(1, 61))) AS scope,
           p.peer_id, p.isp_label, r.relay_ip, s.server_machine_room AS room, p.bad, false AS tolerant
    FROM device_reports p
    JOIN relay_messages r ON r.row_key = p.row_key
    JOIN edition_lines s ON s.ip = r.relay_ip AND s.edition_at IS NULL
    WHERE $present(s.server_machine_room)
      AND abs(epoch_us(p.arrived_at) - epoch_us(p.event_time)) <= 600000000
      AND abs(epoch_us(r.arrived_at) - epoch_us(r.event_time)) <= 600000000
)
SELECT scope AS window_end, kind, entity, suspects FROM $two_stage_blame(scoped)
