"""Text corpus preparation for language model training: filter, deduplicate, mix and tokenize.

Nothing else in riskloom imports this package.
"""
