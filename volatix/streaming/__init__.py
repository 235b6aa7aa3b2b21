"""Structured Streaming versions of the feed and snapshot jobs."""
