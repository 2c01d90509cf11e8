"""Spark analytics for decoy-network telemetry.

Normalises raw decoy-session, IDS-alert and connection logs into Parquet event
tables, pseudonymises sources, detects attacks with signatures and per-source
rate windows, keeps daily and hourly rollups, and answers dashboard reports.
"""

__version__ = "0.1.0"
