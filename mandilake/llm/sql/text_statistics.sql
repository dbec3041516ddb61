-- The counts behind the base quality rules, and whether a document fails them.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest(range(1, len(words) - 6)) AS start,
        unnest(list_transform(range(1, len(words) - 6), lambda i: array_to_string(words[i:i + 7], ' '))) AS phrase
    FROM texts
), repeats AS (
    SELECT row_no, count(DISTINCT place) AS n_repeat_words FROM (
        SELECT row_no, unnest(range(start, start + 8)) AS place
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1)
    ) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 20 OR 100 * coalesce(repeats.n_repeat_words, 0) > 30 * len(words) AS base_failed
FROM texts LEFT JOIN repeats USING (row_no)
