"""Corpus preprocessing for language-model training: filter, deduplicate, mix and tokenize.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns. Unless
documented otherwise, null text is treated as empty, each input row produces one output row, other
columns pass through, output columns overwrite input columns of the same name, and empty input
produces empty output.
"""
