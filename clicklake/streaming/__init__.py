"""Structured Streaming versions of cleaning, the marts and the warehouse upsert."""
