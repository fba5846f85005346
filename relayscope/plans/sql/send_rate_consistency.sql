SELECT coalesce($text(s.app_id), '') AS app_id, coalesce($text(s.client_type), '') AS client_type,
       count(*) AS records, count(timed_rate) AS timed, count(*) FILTER (abs(rate - timed_rate) > 0.01) AS contradicted,
       count(timed_rate) FILTER (rate IS NULL) AS recoverable,
       count(*) FILTER (timed_rate > 0.5 AND NOT bad) AS missed_bad,
       count(*) FILTER (timed_rate <= 0.5 AND bad) AS false_bad
FROM (SELECT *, if($int(time_toal) > 0, $int(send_time) / $int(time_toal), NULL) AS timed_rate FROM stored_records) s
GROUP BY ALL
