WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later || ' '
                || lead(word, 3) OVER later || ' ' || lead(word, 4) OVER later AS phrase
    FROM numbered WINDOW later AS (PARTITION BY doc_id ORDER BY place)
),
twins AS (SELECT * FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (SELECT doc_id, count(DISTINCT place + step) AS covered FROM twins, range(5) AS steps(step) GROUP BY ALL),
stop_words AS (
    SELECT unnest([word, upper(word[1]) || word[2:]]) AS word
    FROM unnest(regexp_extract_all('
        the of and to a in is that it for was on with as be by at this are from or have not
        der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
        de la le et les des en un du une que est pour qui dans par sur au pas avec
        de la que el en y los se del las un por con no una su para es al lo', '\S+')) AS listed(word)
),
stops AS (SELECT doc_id, count(*) AS n_stop_words FROM numbered SEMI JOIN stop_words USING (word) GROUP BY ALL),
measures AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
           concat_ws(',',
               CASE WHEN n_words < 10 THEN 'length' END,
               CASE WHEN 5 * n_repeat_words > n_words THEN 'repetition' END,
               CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 12 * n_words THEN 'word_length' END,
               CASE WHEN 4 * n_symbols > n_words THEN 'symbols' END,
               CASE WHEN 2 * len(regexp_extract_all(body, '!')) > n_words THEN 'exclamations' END,
               CASE WHEN n_words >= 60 AND 50 * coalesce(n_stop_words, 0) < n_words THEN 'stop_words' END,
               CASE WHEN 2 * n_dup_lines > len(lines) THEN 'duplicate_lines' END,
               CASE WHEN n_words < 2 * len(lines) THEN 'line_length' END) AS failed_rules
    FROM parts LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
)
SELECT * EXCLUDE (failed_rules), n_words < 10 OR 5 * n_repeat_words > n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM measures
