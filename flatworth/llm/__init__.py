"""Text corpus preparation for LLM training: filtering, deduplication, pseudonymization, packing and sharding.

Nothing else in the library depends on this package. See ``README.md`` in this directory for the operators.
"""
