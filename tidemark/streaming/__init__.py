"""Restartable streaming jobs and their idempotent per-batch outputs."""
