SELECT kind, (row_number() OVER worst_first)::int AS place, entity, blamed_days, blamed_hours, bad_records, last_hour
FROM (SELECT kind, entity, count(DISTINCT hour_start::date) AS blamed_days, count(*) AS blamed_hours,
             sum(bad_records)::bigint AS bad_records, max(hour_start) AS last_hour
      FROM localize_from_store GROUP BY ALL)
WINDOW worst_first AS (PARTITION BY kind ORDER BY blamed_days DESC, blamed_hours DESC, bad_records DESC, entity)
QUALIFY place <= 20
