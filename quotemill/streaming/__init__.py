"""Structured Streaming versions of the staging loads and of the weekly means."""
