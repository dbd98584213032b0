"""Mapping from the sentiment vendor's tickers to price symbols."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_SUFFIX = ".US"


def ticker_to_symbol(ticker: Column | str) -> Column:
    """Remove every literal ``.US`` from a ticker, preserving case, spaces and other suffixes."""
    return F.replace(ticker, F.lit(EXCHANGE_SUFFIX), F.lit(""))
