"""Structured Streaming jobs over the fetch log as it arrives."""
