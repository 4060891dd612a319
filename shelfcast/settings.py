"""Default settings for the forecasting jobs. Every job accepts overrides as arguments."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from shelfcast.columns import UNITS


@dataclass(frozen=True)
class Period:
    """A purchase date range from ``first_day`` to ``last_day``, both inclusive."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the period ends ({self.last_day}) before it starts ({self.first_day})"
            )


@dataclass(frozen=True)
class Selection:
    """The categories and cities to model; ``None`` disables the corresponding filter."""

    categories: Sequence[str] | None = None
    cities: Sequence[str] | None = None


@dataclass(frozen=True)
class Target:
    """The target column and forecast horizon in weeks, recorded with every snapshot, trial and model."""

    target_column: str = UNITS
    horizon: int = 1

    @property
    def name(self) -> str:
        """The target identifier used in directory names and run IDs."""
        return f"{self.target_column}-{self.horizon}"


NEXT_WEEKS_UNITS = Target()

# Order data outside these months is too sparse to model.
MODELLING_PERIOD = Period(date(2017, 1, 1), date(2018, 8, 31))

# The five best-selling categories in the shop's largest city.
BEST_SELLERS = Selection(
    categories=(
        "cama_mesa_banho",
        "beleza_saude",
        "esporte_lazer",
        "informatica_acessorios",
        "moveis_decoracao",
    ),
    cities=("sao paulo",),
)
ALL_SERIES = Selection()

SPLIT_DATE = date(2018, 5, 1)  # Default for standalone jobs.
WORKFLOW_SPLIT_DATE = date(2018, 5, 15)  # Default for the end-to-end workflow.

# Interval between the current snapshot and the reference snapshot that monitoring compares it with.
SNAPSHOT_INTERVAL = timedelta(days=7)
