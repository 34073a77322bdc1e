"""Structured Streaming plumbing: work folders, sinks, keyed tables and job runners."""
