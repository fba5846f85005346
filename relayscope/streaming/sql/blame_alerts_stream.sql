SELECT *
FROM (SELECT first_window AS alert_at, kind, entity, 'raised' AS alert, NULL::bigint AS open_minutes FROM blame_episodes
      UNION ALL
      SELECT last_window + INTERVAL 1 MINUTE, kind, entity, 'cleared', windows FROM blame_episodes)
WHERE alert_at <= (SELECT max(batch_end) FROM tagged_arrivals)
