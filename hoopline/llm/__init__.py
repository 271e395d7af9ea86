"""Text corpus preprocessing for language model training.

The operators take a DataFrame with `doc_id` and `text` columns. See `corpus` for their shared
edge-case handling. Nothing else in hoopline depends on this package.
"""
