"""Spark utilities for corpus operators: batching, checkpoints, skew joins, connected components."""
