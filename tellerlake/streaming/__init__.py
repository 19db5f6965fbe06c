"""Structured Streaming jobs. Each resumes from its checkpoint and applies rows exactly once."""
