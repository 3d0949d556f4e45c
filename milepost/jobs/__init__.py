"""Idempotent batch write jobs. Each can be rerun after success or interruption without data loss or duplicates."""
