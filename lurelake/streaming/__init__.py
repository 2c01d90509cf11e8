"""Structured Streaming versions of ingest, rollups and detection."""
