"""Readers for stored tables, landing folders, CSV feeds, CDC messages and polled responses."""
