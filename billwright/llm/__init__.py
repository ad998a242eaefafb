"""Text corpus preparation for language-model training: filter, deduplicate, tokenise, shard.

Each top-level module implements one operator. ``jobs`` contains shared Spark building blocks and
``kernels`` contains the array routines that run inside tasks. Nothing else in the library depends
on this package.
"""
