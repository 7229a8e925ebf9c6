"""Idempotent writers: reruns and restarts never duplicate rows."""
