"""Interrupted time series model specification and regressors.

    y = intercept + trend * t + level * step + slope * ramp + event + cycle + noise

``t`` is the number of years since the break, ``step`` is 1 from the break onward, and ``ramp`` is ``max(t, 0)``.
``level`` is therefore the level shift at the break and ``slope`` is the change in the annual trend.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, cos, datediff, greatest, lit, sin, unix_date

from styledrift.functions.dates import year_start_date

# Coverage probability of the intervals for effects and fitted values.
INTERVAL = 0.80


@dataclass(frozen=True)
class InterventionDesign:
    """Model specification, including the minimum years of data required overall and on each side of the break.

    The defaults model the arrival of music streaming in 2000, two earlier innovation peaks (each with an
    event window in days), and a 40-year cycle.
    """

    break_year: int = 2000
    events: tuple[date, ...] = (date(1966, 1, 1), date(1993, 1, 1))
    event_window: tuple[int, int] = (-2, 2)
    cycle_days: float = 40 * 365.25
    cycle_order: int = 3
    min_years: int = 20
    min_years_per_side: int = 2

    @property
    def terms(self) -> list[str]:
        """Coefficient names, in the column order of ``matrix``."""
        fourier_names = [
            f"{func_name}{order}"
            for order in range(1, self.cycle_order + 1)
            for func_name in ("sin", "cos")
        ]
        return ["intercept", "trend", "level", "slope", "event", *fourier_names]

    @property
    def parts(self) -> dict[str, slice]:
        """The slice of ``terms`` for each additive component of a fitted value."""
        return {
            "trend_part": slice(0, 2),
            "cycle_part": slice(5, len(self.terms)),
            "event_part": slice(4, 5),
            "intervention_part": slice(2, 4),
        }

    def matrix(self, years: np.ndarray) -> np.ndarray:
        """Build the design matrix, with terms along a new last axis. NumPy equivalent of ``with_design_terms``."""
        unique_years, inverse_indices = np.unique(years, return_inverse=True)
        t = unique_years - self.break_year
        days = years_to_epoch_days(unique_years)
        offsets = days[:, None] - np.array(self.events, dtype="datetime64[D]").astype(
            int
        )
        event = (
            (offsets >= self.event_window[0]) & (offsets <= self.event_window[1])
        ).any(axis=1)
        angles = [
            2 * np.pi * order * days / self.cycle_days
            for order in range(1, self.cycle_order + 1)
        ]
        fourier_columns = [func(angle) for angle in angles for func in (np.sin, np.cos)]
        return np.column_stack(
            [np.ones(len(t)), t, t >= 0, t.clip(min=0), event, *fourier_columns]
        )[inverse_indices]


def interval_quantiles(interval: float) -> tuple[float, float]:
    """Return the lower and upper quantile levels of a central interval with the given coverage."""
    if not 0 < interval < 1:
        raise ValueError(f"interval must lie strictly between 0 and 1, not {interval}")
    return (1 - interval) / 2, (1 + interval) / 2


def years_to_epoch_days(years: np.ndarray) -> np.ndarray:
    """Return the number of days from the Unix epoch to 1 January of each year."""
    return (years - 1970).astype("datetime64[Y]").astype("datetime64[D]").astype(int)


def intervention_terms(
    df: DataFrame,
    period: str = "year",
    break_period: int = InterventionDesign.break_year,
) -> DataFrame:
    """Add ``step`` (1 from the break onward) and ``ramp`` (periods since the break). Both are 0 before it."""
    elapsed = col(period) - break_period
    return df.withColumns(
        {"step": (elapsed >= 0).cast("int"), "ramp": greatest(elapsed, lit(0))}
    )


def event_indicator(
    df: DataFrame,
    column: str,
    events: Sequence[date] = InterventionDesign.events,
    window: tuple[int, int] = InterventionDesign.event_window,
) -> DataFrame:
    """Add an ``event`` indicator that is 1 if the date falls within ``window`` (in days) of any event."""
    in_window = lit(False)
    for event in events:
        in_window |= datediff(column, lit(event)).between(*window)
    return df.withColumn("event", in_window.cast("int"))


def fourier_terms(
    df: DataFrame,
    column: str,
    period_days: float = InterventionDesign.cycle_days,
    order: int = InterventionDesign.cycle_order,
) -> DataFrame:
    """Add Fourier terms ``sin1``, ``cos1``, ... for a cycle and its harmonics, with phase 0 on 1970-01-01."""
    fourier_columns = {
        f"{func_name}{harmonic}": func(
            2 * math.pi * harmonic * unix_date(column) / period_days
        )
        for harmonic in range(1, order + 1)
        for func_name, func in (("sin", sin), ("cos", cos))
    }
    return df.withColumns(fourier_columns)


def with_design_terms(
    df: DataFrame, design: InterventionDesign = InterventionDesign()
) -> DataFrame:
    """Add ``ds`` (1 January of ``year``) and the intervention, event and Fourier terms."""
    with_intervention = intervention_terms(
        df.withColumn("ds", year_start_date("year")), "year", design.break_year
    )
    with_events = event_indicator(
        with_intervention, "ds", design.events, design.event_window
    )
    return fourier_terms(with_events, "ds", design.cycle_days, design.cycle_order)
