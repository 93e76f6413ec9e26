"""Corpus preparation for language model training: filtering, deduplication, counting and packing.

Operators take DataFrames with the columns ``doc_id`` and ``text`` (or ``url``). Most return their
input with result columns added. Input columns with the same name as a result column are
overwritten, and all others pass through. :mod:`listinglens.llm.queries` applies the operators to
stored tables.
"""
