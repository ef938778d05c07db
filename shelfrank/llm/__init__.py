"""Text corpus preparation for language model training: scoring, deduplication, mixing, packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Spark handles partitioning and
shuffling, and NumPy does the computation on each task's Arrow batches. Nothing else in the library
depends on this subpackage.
"""
