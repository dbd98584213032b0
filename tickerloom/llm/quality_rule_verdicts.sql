-- Each document's statistics, and whether it passes all eight quality rules.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT doc_id, place, word = lag(word) OVER onward AS stutters,
           list(word) OVER (onward ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), twins AS (
    SELECT *, len(run) = 5 AND count(*) OVER (PARTITION BY doc_id, run) > 1 AS repeats FROM runs
), covered AS (
    SELECT doc_id, stutters,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS in_repeat
    FROM twins
), counted AS (
    SELECT doc_id, count(*) FILTER (in_repeat) AS in_repeats, count(*) FILTER (stutters) AS stutters
    FROM covered
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(in_repeats, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed
           AND 2 * n_dup_lines <= len(lines)
           AND 3 * stutters <= n_words
           AND 10 * n_symbols <= n_words
           AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
           AND 4 * len(regexp_extract_all(body, '[\p{L}\p{M}]')) >= word_chars
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM texts LEFT JOIN counted USING (doc_id)
