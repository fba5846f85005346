WITH outcomes AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start,
           CASE WHEN count(room) > 0 THEN 'located' WHEN count(relay_msg_id) > 0 THEN 'no_room'
                WHEN row_key IN (SELECT row_key FROM relay_messages) THEN 'other_minute' ELSE 'no_relay' END AS outcome
    FROM rated_records
    GROUP BY msg_id, arrived_at, row_key
)
SELECT hour_start, count(*) AS messages,
       count(*) FILTER (outcome = 'located') AS located, count(*) FILTER (outcome = 'no_room') AS no_room,
       count(*) FILTER (outcome = 'other_minute') AS other_minute, count(*) FILTER (outcome = 'no_relay') AS no_relay,
       located / messages AS located_share
FROM outcomes
GROUP BY hour_start
