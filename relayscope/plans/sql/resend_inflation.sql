WITH hours AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start, count(DISTINCT (row_key, batch_end)) AS reports,
           count(DISTINCT msg_id) AS copies, count(DISTINCT (msg_id, relay_msg_id)) AS pairs, count(*) AS joined_rows
    FROM join_publish_relay
    GROUP BY ALL
)
SELECT hour_start, reports, copies - reports AS from_resent_reports, pairs - copies AS from_repeated_relays,
       joined_rows - pairs AS from_double_listings, joined_rows, joined_rows / reports AS inflation
FROM hours
