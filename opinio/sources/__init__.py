"""Readers for review tables and raw JSON-lines deliveries."""
