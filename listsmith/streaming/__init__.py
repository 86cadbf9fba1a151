"""Structured Streaming jobs: first-click captures and campaign sales kept current as rows arrive."""
