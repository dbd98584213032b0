"""Rule-based quality filtering as a short-circuit cascade, in built-in expressions only."""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.frames import bounded_sample, workspace
from tickerloom.llm.words import WORD_PATTERN, bind_once, shingle_hashes, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^\p{L}\s\p{M}]"
REPEAT_WINDOW = 5

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# A text's array of ``words`` and its statistics, by name. A rule pays only for those that it reads.
TextFeatures = Mapping[str, Column]

# No rule counts as cheaper than this share of an empty job's time, below which timings are noise.
TIMER_NOISE = 0.1


@dataclass(frozen=True)
class Rule:
    """A named test of a text and its facts, none of them null, that is true for a bad text."""

    name: str
    rejects: Callable[[Column, TextFeatures], Column]


@dataclass(frozen=True)
class RuleProfile:
    """What a rule took, and which rows it rejected, on a sample."""

    rule: Rule
    seconds: float
    rejected: frozenset[int]


def word_chars(words: Column) -> Column:
    """The number of code points in words."""
    return F.length(F.concat_ws("", words))


def non_blank_lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_duplicates(items: Column) -> Column:
    """The number of items that equal an earlier one."""
    return bind_once(
        items, lambda bound: F.size(bound) - F.size(F.array_distinct(bound))
    )


def count_repeated_ngram_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """The number of words in any run of ``window`` words that the text holds twice or more.

    Sorting their 64-bit hashes brings equal runs together, so n words take n log n steps.
    """

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(run: Column, at: Column) -> Column:
            before = F.get(ordered, at - 1)
            after = F.get(ordered, at + 1)
            return run["hash"].isin(before["hash"], after["hash"])

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gains = F.transform(
            starts, lambda at, n: F.least(F.get(starts, n + 1) - at, F.lit(window))
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    def count(runs: Column) -> Column:
        placed = F.transform(
            runs, lambda run, at: F.struct(run.alias("hash"), at.alias("start"))
        )
        repeated = bind_once(bind_once(F.sort_array(placed), repeated_starts), covered)
        return F.when(count_duplicates(runs) == 0, 0).otherwise(repeated)

    return bind_once(shingle_hashes(words, window), count)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count_consecutive_duplicates(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, at: word == F.get(words, at - 1)))


def _is_mostly_duplicates(items: Column) -> Column:
    return count_duplicates(items) > F.size(items) / 2


def _has_abnormal_word_length(_: Column, facts: TextFeatures) -> Column:
    return bind_once(
        F.try_divide(facts["word_chars"], facts["n_words"]), lambda n: ~n.between(2, 20)
    )


RULES = (
    Rule("too_few_words", lambda _, its: its["n_words"] < 10),
    Rule("repeated_phrases", lambda _, its: its["n_repeat_words"] > its["n_words"] / 5),
    Rule(
        "repeated_lines",
        lambda text, _: bind_once(non_blank_lines(text), _is_mostly_duplicates),
    ),
    Rule(
        "repeated_words",
        lambda _, its: _count_consecutive_duplicates(its["words"]) > its["n_words"] / 3,
    ),
    Rule("too_many_symbols", lambda _, its: its["n_symbols"] > its["n_words"] / 10),
    Rule(
        "shouting",
        lambda text, its: _count_matches(text, UPPERCASE_PATTERN)
        > its["word_chars"] / 2,
    ),
    Rule(
        "too_few_letters",
        lambda text, its: _count_matches(text, NON_LETTER_PATTERN)
        > 0.75 * its["word_chars"],
    ),
    Rule("odd_word_length", _has_abnormal_word_length),
)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    All are zero for a null or blank text.
    """
    return _with_statistics(docs)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = 1000,
    with_statistics: bool = False,
) -> DataFrame:
    """Add ``kept``, and ``rejected_by``: the first rule to reject the text, or null.

    Rules are tried on at most ``sample_rows`` texts and then run, on all texts, in the order of
    ``order_rules``. A text meets no further rule once one rejects it. The order rests on timings,
    so it may change which of several broken rules is named, but never ``kept``.

    A null text is judged as empty, and a rule that gives null does not reject.

    Rows are independent, so repeated rows and null ids need no care, and no rows give none. Other
    columns pass through, except that the results replace any of their names.

    Args:
        with_statistics: Also add the columns of ``text_statistics``. The rules then read them
            instead of measuring again, and are ordered by the cost that is left.
    """
    ordered = order_rules(profile_rules(docs, rules, sample_rows, with_statistics))
    if with_statistics:
        judged = _with_statistics(docs, rejected_by=partial(_first_rejection, ordered))
    else:
        judged = docs.withColumn(
            "rejected_by", first_rejecting_rule(F.col("text"), ordered)
        )
    return judged.withColumn("kept", F.col("rejected_by").isNull())


def first_rejecting_rule(text: Column, rules: Sequence[Rule]) -> Column:
    """The name of the first of the rules that rejects a text; those after it are not evaluated."""
    text = F.coalesce(text, F.lit(""))
    return bind_once(
        split_words(text),
        lambda words: _first_rejection(
            rules, text, _compute_text_features(text, words)
        ),
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    sample_rows: int,
    with_statistics: bool = False,
) -> list[RuleProfile]:
    """Time each rule alone on a sample, beyond the time that reading the sample takes.

    The words, and ``with_statistics`` those too, are computed beforehand and cost no rule anything.
    """
    texts = bounded_sample(
        docs.selectExpr("doc_id", "nvl(text, '') AS text"), sample_rows
    )
    split = texts.withColumns(
        {"words": split_words("text"), "row": F.monotonically_increasing_id()}
    )
    facts = _compute_text_features(F.col("text"), F.col("words"))
    known = {name: facts[name] for name in STATISTIC_COLUMNS if with_statistics}
    facts |= {name: F.col(name) for name in known}
    with workspace(docs.sparkSession) as store:
        sample = store(split.withColumns(known))

        def run(rule: Rule) -> RuleProfile:
            rejected = F.when(rule.rejects(F.col("text"), facts), F.col("row"))
            verdicts = sample.select(rejected)
            start = time.perf_counter()
            rows = frozenset(row for (row,) in verdicts.collect() if row is not None)
            return RuleProfile(rule, time.perf_counter() - start, rows)

        idle = Rule(
            "idle", lambda text, its: F.octet_length(text) < F.size(its["words"])
        )
        reading = min(run(idle).seconds, run(idle).seconds)
        return [
            RuleProfile(
                trial.rule,
                max(trial.seconds - reading, TIMER_NOISE * reading),
                trial.rejected,
            )
            for trial in map(run, rules)
        ]


def order_rules(trials: Sequence[RuleProfile]) -> list[Rule]:
    """Rules by rejections per second, each counted on the rows that the ones before it let pass."""
    waiting, ordered, gone = list(trials), [], set()
    while waiting:
        best = max(
            waiting, key=lambda t: (len(t.rejected - gone) / t.seconds, -t.seconds)
        )
        waiting.remove(best)
        ordered.append(best.rule)
        gone |= best.rejected
    return ordered


def _compute_text_features(text: Column, words: Column) -> dict[str, Column]:
    return {
        "words": words,
        "n_words": F.size(words),
        "word_chars": word_chars(words),
        "n_symbols": _count_matches(text, SYMBOL_PATTERN),
        "n_dup_lines": count_duplicates(non_blank_lines(text)),
        "n_repeat_words": count_repeated_ngram_words(words),
    }


def _first_rejection(
    rules: Sequence[Rule], text: Column, facts: TextFeatures
) -> Column:
    verdicts = (F.when(rule.rejects(text, facts), rule.name) for rule in rules)
    return F.coalesce(*verdicts, F.lit(None).cast("string"))


def _with_statistics(
    docs: DataFrame, **derived: Callable[[Column, TextFeatures], Column]
) -> DataFrame:
    """Add the statistics and columns ``derived`` from them. A text is split and measured once."""
    text = F.coalesce("text", F.lit(""))

    def report(words: Column, measured: Column) -> Column:
        known = {name: measured[name] for name in STATISTIC_COLUMNS}
        known |= {
            name: of(text, {"words": words, **known}) for name, of in derived.items()
        }
        return F.struct(*(value.alias(name) for name, value in known.items()))

    def measure(words: Column) -> Column:
        facts = _compute_text_features(text, words)
        measured = F.struct(
            *(facts[name].cast("long").alias(name) for name in STATISTIC_COLUMNS)
        )
        return bind_once(measured, lambda bound: report(words, bound))

    reports = F.transform(F.array(split_words(text)), measure)
    return docs.drop(*STATISTIC_COLUMNS, *derived).select("*", F.inline_outer(reports))
