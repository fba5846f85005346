WITH scoped AS (
    SELECT *, hour_start AS scope, false AS tolerant FROM stored_records
    WHERE $present(peer_id) AND $present(relay_ip) AND $present(room)
)
SELECT scope AS hour_start, kind, entity, records, bad_records FROM $two_stage_blame(scoped)
