"""Batch DataFrame transformations for listings, requests and replies."""
