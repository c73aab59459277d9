"""Text preparation for language model training: filtering, deduplication, tokenising, packing and search.

Nothing else in the library depends on this package.
"""
