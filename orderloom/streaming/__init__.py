"""Structured Streaming jobs that keep the portal's tables and indexes up to date."""
