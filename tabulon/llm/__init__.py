"""Operators for preparing text corpora: filtering, deduplication, mixing, packing.

Each module holds one operator with its general interface and, at its end, the
job that applies it to a whole table. Nothing outside this package imports it.
"""
