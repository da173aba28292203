"""Text corpus preprocessing for language model training.

Unless documented otherwise, all operators handle edge cases the same way: rows with a null id are
dropped, rows are deduplicated by id (keeping the maximum text or vector), null text is treated as
an empty string, and unused columns are ignored.
"""
