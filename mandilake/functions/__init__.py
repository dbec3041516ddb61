"""Column expressions. Each business formula is defined once here and shared by batch and streaming jobs."""
