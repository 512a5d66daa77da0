"""Ingestion of raw messages into typed records, flattened facts and activity rows."""
