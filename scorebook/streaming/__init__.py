"""Structured Streaming jobs. Each resumes from its target on restart, and none drops late-arriving data."""
