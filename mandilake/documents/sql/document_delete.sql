SELECT document_id, status IS NOT NULL AS registered, status, count(chunk_id) AS chunks
FROM attachments FULL JOIN attachment_chunks USING (document_id)
WHERE delete_requested IS NOT TRUE
GROUP BY document_id, status
