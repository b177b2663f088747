"""Idempotent batch jobs that build, repair and validate stored results."""
