"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns; ids may be
duplicated or null, and null text is treated as empty. ``queries`` applies the operators to stored
tables.
"""
