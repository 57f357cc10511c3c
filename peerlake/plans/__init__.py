"""Idempotent batch jobs that can be safely rerun after an interruption at any point."""
