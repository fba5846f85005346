SELECT * EXCLUDE (edition_at),
       CASE WHEN rooms > 1 THEN 'conflict' WHEN rooms = 0 THEN 'no_room'
            WHEN listings > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM servers_per_edition
WHERE edition_at IS NULL
