"""DataFrame-to-DataFrame transformations, independent of paths and stored tables.

Raw tables can be heavily skewed, with a third of their rows under one symbol. Operators that read a
symbol's history therefore expect input deduplicated to one row per symbol and day (see
``versions``). This bounds each history at 366 rows per year, regardless of table size.
"""
