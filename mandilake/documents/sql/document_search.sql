WITH pairs AS (
    SELECT search_id, chunk_id, document_id, chunk_index, filename,
           list_sum(list_transform(list_zip(search.embedding, chunk.embedding),
                                   lambda pair: coalesce(pair[1]::DOUBLE * pair[2]::DOUBLE, 'NaN'::DOUBLE)))
               AS similarity
    FROM attachment_chunks AS chunk
    JOIN attachments USING (document_id)
    JOIN doc_searches AS search ON len(search.embedding) = len(chunk.embedding)
    WHERE status = 'ready' AND regexp_matches(query_text, '[^\t-\r\x1C-\x1F\x{85}\p{Z}]')
)
SELECT search_id,
       (row_number() OVER (PARTITION BY search_id ORDER BY similarity DESC, document_id, chunk_index))::INT AS hit_rank,
       chunk_id, document_id, chunk_index, filename, round(similarity, 4) AS score
FROM pairs
WHERE isfinite(similarity)
QUALIFY hit_rank <= 5
