"""Column expressions for class probabilities and direction predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.defaults import THRESHOLD

# Probabilities are clipped to this minimum to keep log loss finite.
PROBABILITY_FLOOR = 1e-15


def predicted_prob(probs: Column, label: Column | int) -> Column:
    """Return the first probability for ``label`` in a (label, prob) array, or null if missing."""
    position = F.array_position(probs["label"], label).cast("int")
    return F.get(probs["prob"], position - 1)


def prob_up(probs: Column) -> Column:
    """Return the probability of the up class from a (label, prob) array."""
    return predicted_prob(probs, 1)


def label_probabilities(up: Column) -> Column:
    """Build a (label, prob) array from the probability of the up class."""
    return F.array(
        F.struct(F.lit(1).alias("label"), up.alias("prob")),
        F.struct(F.lit(-1).alias("label"), (1 - up).alias("prob")),
    )


def predicted_direction(up: Column, threshold: Column | float = THRESHOLD) -> Column:
    """Return 1 if the probability of the up class is at least ``threshold``, else -1."""
    return F.when(up >= threshold, 1).otherwise(-1)


def direction_label(direction: Column) -> Column:
    """Map 1 to ``up`` and any other value to ``down``."""
    return F.when(direction == 1, "up").otherwise("down")


def negative_log_likelihood(probability: Column) -> Column:
    """Compute log loss from the predicted probability of the observed outcome."""
    return 0 - F.ln(F.greatest(probability, F.lit(PROBABILITY_FLOOR)))
