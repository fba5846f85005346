WITH counted AS (
    SELECT utc_day, room, relay_ip, count(*) AS n, count(*) FILTER (bad) AS b
    FROM stored_records WHERE $present(relay_ip) AND $present(room) GROUP BY ALL
),
scored AS (
    SELECT *, (b + c) / (n + m) AS p, (b / n - c / m) / sqrt(p * (1 - p) * (1 / n + 1 / m)) AS z_score
    FROM (SELECT *, (sum(n) OVER peers - n)::bigint AS m, (sum(b) OVER peers - b)::bigint AS c
          FROM counted WINDOW peers AS (PARTITION BY utc_day, room))
    WHERE m > 0 AND b * m > c * n
)
SELECT utc_day,
       (row_number() OVER (PARTITION BY utc_day ORDER BY round(z_score, 6) DESC, room, relay_ip))::int AS place,
       room, relay_ip, n AS records, b AS bad_records, m AS peer_records, c AS peer_bad_records, z_score
FROM scored
QUALIFY place <= 10
