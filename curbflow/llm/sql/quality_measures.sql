WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
runs AS (
    SELECT doc_id, start, count(run) OVER (PARTITION BY doc_id, run) AS occurrences
    FROM (
        SELECT doc_id, start, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS run
        FROM (SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM split)
        WINDOW in_order AS (PARTITION BY doc_id ORDER BY start)
    )
),
repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM runs, range(3) AS steps(step)
    WHERE occurrences > 1
    GROUP BY doc_id
),
with_lines AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 50 OR 100 * coalesce(repeated.n_repeat_words, 0) > 50 * len(words) AS base_failed
FROM with_lines LEFT JOIN repeated USING (doc_id)
