"""Joins, running aggregates and quantiles that scale to large, skewed datasets.

These modules are domain-agnostic. They use measured sizes to decide when to broadcast and how to handle
oversized groups, so jobs don't have to. The chosen strategy never affects the result.
"""
