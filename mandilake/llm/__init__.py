"""Text preprocessing for language-model training: filtering, deduplication, mixing and tokenisation.

Each operator reads only its documented input columns. Other columns are passed through regardless of name, except
that a column with the same name as an output is overwritten.
"""
