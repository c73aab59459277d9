"""Readers and writers for corpora, word models and vector tables."""
