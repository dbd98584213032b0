"""Default dates and thresholds for job parameters."""

from dataclasses import dataclass
from datetime import date, timedelta

# Models are trained on dates through TRAIN_END and evaluated on later dates through EVAL_END.
TRAIN_END = date(2025, 1, 30)
EVAL_END = date(2025, 2, 28)

# Jobs never derive the run date from the system clock, which keeps runs reproducible.
FRESHNESS_RUN_DATE = date(2025, 3, 29)
FORECAST_RUN_DATE = date(2025, 3, 30)
LANDING_RUN_DATE = date(2025, 4, 6)

# Incremental indicator updates process bars loaded on or after this UTC date.
UPDATE_FROM = date(2025, 3, 1)

# Classification thresholds: predict up when its probability is at least the threshold.
THRESHOLD = 0.5
FOLD_THRESHOLD = 0.475

# L2 regularisation strength for the weights of standardised features.
PENALTY = 0.01

# Number of most recent trading days whose predictions vote on next week's direction.
VOTING_DAYS = 7


@dataclass(frozen=True)
class Fold:
    """A validation window from ``train_end`` (exclusive) to ``test_end`` (inclusive)."""

    train_end: date
    test_end: date

    def __post_init__(self) -> None:
        if self.test_end <= self.train_end:
            raise ValueError(
                f"a fold must end after {self.train_end}, not on {self.test_end}"
            )

    @property
    def test_start(self) -> date:
        """First day of the validation window."""
        return self.train_end + timedelta(days=1)


WEEKLY_FOLDS = (
    Fold(date(2025, 1, 31), date(2025, 2, 7)),
    Fold(date(2025, 2, 7), date(2025, 2, 14)),
    Fold(date(2025, 2, 14), date(2025, 2, 21)),
    Fold(date(2025, 2, 21), date(2025, 2, 28)),
)
