"""Domain-independent utilities for skew handling, ranking, quantiles and scratch tables."""
