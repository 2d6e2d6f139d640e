"""Structured Streaming sources, sinks, triggers and drift-aware ingestion."""
