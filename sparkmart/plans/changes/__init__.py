"""Batch views of change messages and polled responses."""
