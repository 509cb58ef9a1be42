"""Declared schemas, readers, ingestion with quarantine and stored tables."""
