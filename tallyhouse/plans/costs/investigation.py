"""Date range and filter configuration for cost analysis."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column

from tallyhouse.functions.columns import optional_isin, present
from tallyhouse.functions.dates import GRANULARITIES, in_time_range
from tallyhouse.operators.changepoints import BASELINE_DAYS


@dataclass(frozen=True)
class CostAnalysisConfig:
    """Configuration for comparing an inclusive date range with the prior period of equal length.

    Attributes:
        granularity: time bucket size for trends: DAY, WEEK or MONTH.
        noise_floor: minimum credits for a service or warehouse to be included in rankings and rules.
        warehouses: warehouses to include; empty means all.
        services: service types to include; empty means all.
    """

    start: date = date(2026, 4, 1)
    end: date = date(2026, 6, 30)
    granularity: str = "DAY"
    noise_floor: Decimal = Decimal(1)
    warehouses: Sequence[str] = ()
    services: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the range ends on {self.end}, before it starts on {self.start}"
            )
        if self.granularity.upper() not in GRANULARITIES:
            raise ValueError(
                f"granularity must be one of {', '.join(GRANULARITIES)}, not {self.granularity!r}"
            )

    @property
    def days(self) -> int:
        """The number of days in the range."""
        return (self.stop - self.start).days

    @property
    def stop(self) -> date:
        """The exclusive end date of the range."""
        return self.end + timedelta(days=1)

    @property
    def midpoint(self) -> date:
        """The start date of the second half of the range, in which regressions are measured."""
        return self.start + timedelta(days=self.days // 2)

    @property
    def prior_start(self) -> date:
        """The start date of the prior period."""
        return self.start - timedelta(days=self.days)

    def covers(self, time_col: str) -> Column:
        """Return a predicate that checks whether ``time_col`` is within the date range."""
        return in_time_range(time_col, self.start, self.stop)

    def covers_with_history(self, time_col: str) -> Column:
        """Like ``covers``, with a lookback of the prior period or a full baseline plus a week, whichever is longer."""
        return in_time_range(
            time_col,
            self.start - timedelta(days=max(self.days, BASELINE_DAYS + 7)),
            self.stop,
        )

    def includes_warehouse(self, warehouse_col: str) -> Column:
        """Return a predicate that checks whether ``warehouse_col`` is non-null and passes the warehouse filter."""
        return present(warehouse_col) & optional_isin(warehouse_col, self.warehouses)


DEFAULT_ANALYSIS_CONFIG = CostAnalysisConfig()
