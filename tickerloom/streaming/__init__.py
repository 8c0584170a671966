"""Structured Streaming jobs. Each writes its results to tables and resumes from a checkpoint."""
