"""Structured Streaming jobs for detection, monitoring and load testing."""
