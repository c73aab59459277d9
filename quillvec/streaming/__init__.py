"""Structured Streaming jobs that incrementally update corpora, vectors, models and reports."""
