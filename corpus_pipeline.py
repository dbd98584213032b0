"""Pipeline that turns raw documents into a tokenized training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns, including extra columns of any name. Empty
input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.frames import stored, workspace
from tickerloom.llm.mixing import mix_sources, round_robin_weights
from tickerloom.llm.pieces import encode_pieces
from tickerloom.llm.quality_rules import apply_rules
from tickerloom.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, read_corpus_table
from tickerloom.llm.simhash import drop_simhash_duplicates
from tickerloom.llm.substring_dedup import remove_repeated_passages


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    The rules depend only on the text, so duplicate rows are all kept or all dropped.
    """
    return _unpack_columns(
        apply_rules(_pack_columns(docs)).filter("kept"), recount=False
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ``doc_id`` per group.

    Null ids sort last, identical rows collapse to one, and null and blank texts form one group.
    """
    return drop_simhash_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty.

    Rows with the same id count as one document, and null ids sort last. Texts that were already
    null or empty are kept. ``n_chars`` is recomputed.
    """
    deduped = remove_repeated_passages(_pack_columns(docs))
    return _unpack_columns(deduped.filter("NOT emptied"), recount=True)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words.

    Upsampled copies keep their id. Null is treated as a separate source, duplicate rows are
    counted individually, and texts with no words are dropped.
    """
    mixed = mix_sources(_pack_columns(docs), round_robin_weights(SOURCE_WEIGHTS))
    return _unpack_columns(mixed, recount=True)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, with the best segmentation and three alternatives.

    Null or empty text yields no ids. Of the input columns, only ``doc_id``, ``lang`` and
    ``source`` are kept.
    """
    encoded = encode_pieces(docs, PIECE_MODEL)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", "lang", "source", n_tokens, "ids", "score", "alternatives"
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select the operator input columns and nest the rest in a struct to avoid name collisions."""
    passthrough = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "source", "text", passthrough.alias("document"))


def _unpack_columns(packed: DataFrame, recount: bool) -> DataFrame:
    document = F.col("document").withField("text", F.col("text"))
    if recount:
        document = document.withField("n_chars", F.length("text").cast("long"))
    return packed.select(document.alias("document")).select("document.*")
