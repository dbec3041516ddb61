-- The waiting uploads with their words and outcome.
WITH described AS (
    SELECT document_id, coalesce(octet_length(content), 0) AS size_bytes,
           CASE lower(regexp_extract(filename, '[^./][^/]*\.([^./]*)$', 1))
               WHEN 'pdf' THEN 'application/pdf' WHEN 'md' THEN 'text/markdown' WHEN 'markdown' THEN 'text/markdown'
               WHEN 'txt' THEN 'text/plain' WHEN 'csv' THEN 'text/csv' END AS mime_type,
           regexp_extract_all(regexp_replace(try(decode(coalesce(content, ''::BLOB))), '^\x{FEFF}', ''),
                              '[^\t-\r\x1C-\x1F\x{85}\p{Z}]+') AS words
    FROM attachments WHERE status = 'uploaded'
)
SELECT *, CASE WHEN size_bytes > 20971520 THEN 'too_large' WHEN mime_type IS NULL THEN 'unsupported_type'
               WHEN mime_type = 'application/pdf' THEN NULL
               WHEN words IS NULL THEN 'not_utf8' WHEN len(words) = 0 THEN 'no_text' END AS error,
       CASE WHEN error IS NOT NULL THEN 'failed' WHEN mime_type = 'application/pdf' THEN 'uploaded'
            ELSE 'ready' END AS status,
       CASE status WHEN 'ready' THEN least(ceil(len(words) / 320), 2000) ELSE 0 END::INT AS chunks
FROM described
