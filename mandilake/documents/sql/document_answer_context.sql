-- uses: document_search
SELECT search_id, count(chunk_id)::INT AS hits,
       string_agg(printf(E'[Excerpt %d — %s, chunk %d]\n%s',
                         hit_rank, coalesce(filename, 'upload'), hit.chunk_index, content),
                  E'\n\n' ORDER BY hit_rank) AS context,
       coalesce(list(chunk_id ORDER BY hit_rank) FILTER (chunk_id IS NOT NULL), []) AS source_chunk_ids,
       CASE WHEN count(chunk_id) = 0 THEN 'I cannot answer from the attached documents.' END AS refusal
FROM doc_searches LEFT JOIN document_search AS hit USING (search_id) LEFT JOIN attachment_chunks USING (chunk_id)
GROUP BY search_id
