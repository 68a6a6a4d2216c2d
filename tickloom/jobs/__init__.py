"""Idempotent batch jobs for table maintenance."""
