"""Distributed operators over DataFrames: alignment, upsert, multiset diff, keys, profiles."""
