"""Idempotent batch jobs that maintain stored tables. Each is safe to rerun, including after a crash."""
