"""Data sources and storage: files, databases, the warehouse and scratch space."""
