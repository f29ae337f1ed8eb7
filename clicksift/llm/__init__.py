"""Operators for preparing text corpora: mixing, tokenising, filtering,
near-duplicate removal, formatting, archiving and sharding.

Nothing else in the library imports this package.
"""
