"""Structured Streaming jobs: review upserts, popularity with edits, user activation, daily
counts with a watermark, and exactly-once ingest of raw rating files."""
