"""Structured Streaming flows. Each processes the available data, stops, and later resumes from its checkpoint."""
