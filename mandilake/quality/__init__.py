"""Data quality: validation rules, a runner that counts violations, and quality gates that block bad data."""
