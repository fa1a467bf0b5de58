"""Data ingestion: CSV uploads, quarantine, and merges into the stored history."""
