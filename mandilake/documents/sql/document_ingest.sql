-- uses: examined_uploads
SELECT document_id, mime_type, size_bytes, status, error, chunks FROM examined_uploads
