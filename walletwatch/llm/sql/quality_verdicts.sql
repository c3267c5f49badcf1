WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS second, unnest(words[3:]) AS third,
           unnest(range(len(words))) AS place
    FROM parts
), repeated_windows AS (
    SELECT doc_id, place FROM placed WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated_windows) GROUP BY doc_id
), stops AS (
    SELECT doc_id, count(*) AS n_stop_words FROM placed
    WHERE list_contains(string_split(concat_ws(' ',
        'the of and to a in is that it for was on with as be by this at are from',
        'de la le et les en des un du une que est pour qui dans sur par au pas avec',
        'der die und in den von zu das mit sich des für auf ist im dem nicht ein als eine',
        'de la que el en y del los se las un por una no con su para es al lo'), ' '), lower(word))
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_stop_words, 0) AS n_stop_words,
           len(lines) AS n_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•][\x20\x09-\x0D]')]) AS n_bullets,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipses
    FROM parts LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 3 * n_words AND 12 * n_words AND 10 * n_symbols <= n_words
           AND 100 * n_stop_words >= n_words AND n_words >= 3 * n_lines AND 2 * n_dup_lines <= n_lines
           AND 10 * n_bullets <= 9 * n_lines AND 10 * n_ellipses <= 3 * n_lines AS kept
FROM measured
