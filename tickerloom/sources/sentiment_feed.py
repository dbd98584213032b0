"""Decoders for raw sentiment responses, ``{ticker: [{date, count, normalized}]}``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import try_parse_date
from tickerloom.functions.json_values import (
    field_or_default,
    json_integer,
    json_text,
    quote_numbers,
    parse_json_strict,
)
from tickerloom.operators.versions import latest_per_key
from tickerloom.schemas import TICKER_KEY

RESPONSE_TYPE = (
    "map<string, array<struct<date: string, count: variant, normalized: variant>>>"
)


def decode_responses(payloads: DataFrame) -> DataFrame:
    """Add each response's ``status`` and, if it is ``ok``, the records by ticker as ``answer``.

    An HTTP error code gives ``http_error`` regardless of the body. A JSON array (the vendor's
    "no data" response) or an object with no records is ``empty``. Any other body that is not an
    object of arrays of objects is ``invalid``.
    """
    payload = F.col("payload")
    response = F.col("answer")
    record_arrays = F.map_values(response)
    is_well_formed = F.forall(
        record_arrays, lambda records: F.forall(records, F.isnotnull)
    )
    status = (
        F.when(F.col("http_status") >= 400, "http_error")
        .when(
            is_well_formed
            & F.exists(record_arrays, lambda records: F.size(records) > 0),
            "ok",
        )
        .when(
            is_well_formed | F.isnotnull(parse_json_strict(payload, "array<variant>")),
            "empty",
        )
        .otherwise("invalid")
    )
    return (
        payloads.withColumn(
            "answer",
            parse_json_strict(quote_numbers(payload, "normalized"), RESPONSE_TYPE),
        )
        .withColumn("status", status)
        .withColumn("answer", F.expr("if(status = 'ok', answer, null)"))
    )


def parse_sentiment_payload(decoded: DataFrame) -> DataFrame:
    """Explode decoded responses into one row per dated record, with its array ``position``.

    The score remains a string in the vendor's original formatting. A missing count defaults to 0
    and a missing score to an empty string, whereas null or mistyped values become null.
    """
    count = F.col("record.count")
    score = F.col("record.normalized")
    # explode_outer stops Catalyst from inferring a non-empty filter that would re-parse the JSON.
    return (
        decoded.selectExpr(
            "fetch_id", "fetched_at", "explode_outer(answer) AS (ticker, records)"
        )
        .selectExpr(
            "fetch_id",
            "fetched_at",
            "ticker",
            "posexplode(records) AS (position, record)",
        )
        .withColumns(
            {
                "date": try_parse_date(F.col("record.date")),
                "news_count": field_or_default(count, json_integer(count), 0),
                "sentiment_score": field_or_default(score, json_text(score), ""),
            }
        )
        .filter("date IS NOT NULL")
        .drop("record")
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by ticker and date, keeping the last record listed in the latest fetch."""
    return latest_per_key(records, TICKER_KEY, "fetch_id", "position").drop("position")
