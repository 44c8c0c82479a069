"""Structured Streaming jobs that score arriving records with saved models."""
