"""Keyed table operators: counts, folds, latest values, running forms."""
