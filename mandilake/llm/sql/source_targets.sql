-- Each document's size, and its source's size and water-filled target.
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
), weighted AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT *, (1.5::DOUBLE * sum(source_size) OVER () - 2 * sum(source_size) OVER filling + 2 * source_size)
        / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM weighted WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN weighted ON sized.source IS NOT DISTINCT FROM weighted.source
