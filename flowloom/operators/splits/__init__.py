"""Strategies for splitting data into train, val and test.

Each strategy assigns whole windows or whole files to a split, never individual rows, and operates on a
summary with one row per window. Only the chronological split guarantees temporal separation between splits.
"""
