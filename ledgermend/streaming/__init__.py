"""Streaming detection and current-state upkeep, plus the versioned tables they write."""
