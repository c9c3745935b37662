"""Composed jobs and the per-query entry points."""
