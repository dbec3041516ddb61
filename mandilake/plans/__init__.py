"""Lakehouse batch jobs. Each writes warehouse tables, is idempotent and can be safely restarted after a failure."""
