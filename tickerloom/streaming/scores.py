"""Streaming aggregations of the score log: weekly accuracy and each symbol's weekly prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import week_start
from tickerloom.operators.evaluation import (
    select_labelled_scores,
    filter_valid_probabilities,
    confusion_counts,
)
from tickerloom.operators.voting import WEEKLY_PREDICTION, get_logged_votes, weekly_vote
from tickerloom.schemas import DAY_KEY
from tickerloom.session import cached
from tickerloom.sources.layout import MONTHLY_LAYOUT
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, StreamJob

__all__ = ["stream_weekly_accuracy", "stream_weekly_vote"]

SCORE_SCHEMA = "score_id bigint, symbol string, date date, actual int, prob_up double"
SCORE_KEY = ("score_id", "date")
ACCURACY_SCHEMA = "symbol string, week_start date, tp bigint, fp bigint, tn bigint, fn bigint, accuracy double"
VOTE_FIELDS = ("date", "score_id", "prob_up")
VOTE_TALLY_SCHEMA = (
    f"symbol string, last_date date, votes bigint, vote_sum bigint, {WEEKLY_PREDICTION} int, "
    "direction_label string, ballots array<struct<date: date, score_id: bigint, prob_up: double>>"
)


def stream_weekly_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Update and return the confusion counts and accuracy per symbol and calendar week.

    Scores are deduplicated no matter how late a duplicate arrives. The weeks affected by a
    micro-batch are recomputed from their monthly partitions, so Spark keeps no streaming state.
    """
    job = StreamJob("weekly_accuracy", data_dir, Warehouse(spark, out_dir), pace)
    scores_table = job.warehouse.table(
        "counted_scores", SCORE_SCHEMA, SCORE_KEY, layout=MONTHLY_LAYOUT
    )
    accuracy_table = job.warehouse.table(
        "weekly_accuracy", ACCURACY_SCHEMA, ["symbol", "week_start"]
    )
    week_key = ("symbol", week_start("date").alias("week_start"))

    def process_batch(scores_df: DataFrame) -> None:
        scores_table.append_if_absent(scores_df.distinct())
        with cached(scores_df.select(*week_key).distinct()) as weeks_df:
            days_df = weeks_df.selectExpr(
                "symbol", "explode(sequence(week_start, week_start + 6)) date"
            )
            counts_df = (
                scores_table.near(days_df, DAY_KEY)
                .groupBy(*week_key)
                .agg(*confusion_counts())
            )
            accuracy_table.upsert(
                counts_df.selectExpr("*", "(tp + tn) / (tp + fp + tn + fn) AS accuracy")
            )

    job.run(
        select_labelled_scores(job.read("direction_scores"), *DAY_KEY), process_batch
    )
    return accuracy_table.current()


def stream_weekly_vote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Update and return each symbol's weekly prediction, based on its last seven scored days.

    A day that leaves this window can never re-enter it, so the only state needed is those seven
    votes, stored in the ``ballots`` column of the symbol's row.
    """
    job = StreamJob("weekly_vote", data_dir, Warehouse(spark, out_dir), pace)
    tally_table = job.warehouse.table("standing_calls", VOTE_TALLY_SCHEMA, ["symbol"])

    def process_batch(scores_df: DataFrame) -> None:
        with cached(
            get_logged_votes(scores_df).select("symbol", *VOTE_FIELDS)
        ) as new_votes_df:
            current_tallies_df = tally_table.resolve(
                tally_table.versions().join(new_votes_df, "symbol", "left_semi")
            )
            stored_votes_df = current_tallies_df.select("symbol", F.inline("ballots"))
            votes_df = get_logged_votes(new_votes_df.unionByName(stored_votes_df))
            votes_agg = F.sort_array(F.collect_list(F.struct(*VOTE_FIELDS))).alias(
                "ballots"
            )
            tally_table.upsert(weekly_vote(votes_df, ["symbol"], votes_agg))

    job.run(
        filter_valid_probabilities(job.read("direction_scores")).select(
            "symbol", *VOTE_FIELDS
        ),
        process_batch,
    )
    return tally_table.current().drop("ballots")
