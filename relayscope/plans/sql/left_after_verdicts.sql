-- The windowed records that the given verdicts on servers do not explain.
SELECT r.* FROM windowed_records r
ANTI JOIN @ a ON a.window_end = r.window_end AND a.verdict = 'room' AND a.room = r.room
ANTI JOIN @ b ON b.window_end = r.window_end AND b.verdict = 'ip' AND b.relay_ip = r.relay_ip
