"""Structured Streaming jobs that keep reports current from landed feeds."""
