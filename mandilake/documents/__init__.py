"""Business documents: upload validation, text chunking, embedding, search and answers with citations."""
