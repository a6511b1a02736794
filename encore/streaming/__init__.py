"""Structured Streaming jobs: enriched plays and the daily report kept current as play files land."""
