"""Exact analytics on the silver layer: weekly activity patterns, actors and repositories."""
