-- uses: examined_uploads
WITH numbered AS (
    SELECT document_id, chunks, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
    FROM examined_uploads WHERE status = 'ready'
), placed AS (SELECT *, unnest([place // 320 - 1, place // 320])::INT AS chunk_index FROM numbered)
SELECT document_id, chunk_index, string_agg(word, ' ' ORDER BY place) AS content, count(*)::INT AS words
FROM placed
WHERE chunk_index BETWEEN 0 AND chunks - 1 AND place < chunk_index * 320 + 400
GROUP BY document_id, chunk_index
