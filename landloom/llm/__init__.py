"""Text corpus preparation for language model training: extraction, filtering, deduplication, encoding and output.

Nothing else in the library depends on this package.
"""
