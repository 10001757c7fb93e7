"""Reusable DataFrame operators: ordering, checks, merges, folds, graphs."""
