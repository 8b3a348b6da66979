"""Metric requests, validated against the definitions at construction time, before any data is read."""

import operator
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from difflib import get_close_matches
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.metrics.definitions import (
    DIMENSIONS,
    METRICS,
    ROSTER,
    Cumulative,
    Dimension,
)

_COMPARISONS: dict[str, Callable[..., Column]] = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
_TEXT_TESTS: dict[str, Callable[..., Column]] = {
    "like": lambda column, pattern: column.like(pattern)
}
_LIST_TESTS: dict[str, Callable[..., Column]] = {
    "in": lambda column, *values: column.isin(*values),
    "not_in": lambda column, *values: ~column.isin(*values),
}
_NULL_TESTS: dict[str, Callable[..., Column]] = {
    "is_null": F.isnull,
    "is_not_null": F.isnotnull,
}

OPERATORS = _COMPARISONS | _TEXT_TESTS | _LIST_TESTS | _NULL_TESTS


class InvalidRequest(ValueError):
    """Raised when a request fails validation against the metric definitions."""


class Filter:
    """A condition on a dimension, such as ``Filter("player__position", "in", "Catcher", "Shortstop")``.

    As in SQL, a null matches only ``is_null``.
    """

    def __init__(self, dimension: str, op: str, *values: object):
        validate_names("dimension", [dimension], DIMENSIONS)
        validate_names("test", [op], OPERATORS)
        self.dimension = DIMENSIONS[dimension]
        self.test = op
        self.values = values
        expected_count = 0 if op in _NULL_TESTS else 1
        if len(values) < expected_count or (
            len(values) > expected_count and op not in _LIST_TESTS
        ):
            raise InvalidRequest(f"Test {op!r} cannot take {len(values)} values.")
        if not all(isinstance(value, self.dimension.value_type) for value in values):
            raise InvalidRequest(
                f"Values of {dimension!r} must be of type {self.dimension.value_type.__name__}."
            )
        if op in _TEXT_TESTS and self.dimension.value_type is not str:
            raise InvalidRequest(
                f"{dimension!r} is not text, so it cannot be matched with a pattern."
            )

    @property
    def dimensions(self) -> list[Dimension]:
        return [self.dimension]

    def condition(self) -> Column:
        """Build the predicate on the column named after the dimension."""
        return OPERATORS[self.test](F.col(self.dimension.name), *self.values)


class AnyOf:
    """A logical OR of one or more filters."""

    def __init__(self, *filters: Filter):
        if not filters:
            raise InvalidRequest("Give at least one filter to choose from.")
        self.filters = filters

    @property
    def dimensions(self) -> list[Dimension]:
        return [filter_.dimension for filter_ in self.filters]

    def condition(self) -> Column:
        """Build the OR predicate on the columns named after the filters' dimensions."""
        return reduce(operator.or_, (filter_.condition() for filter_ in self.filters))


Condition = Filter | AnyOf


@dataclass(frozen=True)
class CareerFilter:
    """A condition on a player's metric over all seasons, such as ``CareerFilter("total_home_runs", ">=", 10)``.

    The career value ignores the request's other filters. A player with no rows in the metric's fact never matches.
    """

    metric: str
    test: str
    value: float

    def __post_init__(self) -> None:
        validate_names("metric", [self.metric], METRICS)
        validate_names("comparison", [self.test], _COMPARISONS)
        if isinstance(self.value, bool) or not isinstance(self.value, int | float):
            raise InvalidRequest(
                f"Metric {self.metric!r} can only be compared with a number."
            )

    def condition(self) -> Column:
        """Build the predicate on the column named after the metric."""
        return _COMPARISONS[self.test](F.col(self.metric), self.value)


@dataclass(frozen=True)
class MetricRequest:
    """A request for metrics grouped by dimensions.

    Attributes:
        where: Filters, combined with AND.
        order_by: Requested metrics or dimensions to sort by; a leading minus sorts descending. Nulls sort last.
        limit: Maximum number of rows to return after sorting.
        careers: Career filters. Only players who match all of them are included.

    Raises:
        InvalidRequest: If a name is unknown or duplicated, a dimension is not reachable from one of the metrics, or a
            cumulative metric is filtered by time without being grouped by it.
    """

    metrics: Sequence[str]
    group_by: Sequence[str] = ()
    where: Sequence[Condition] = ()
    order_by: Sequence[str] = ()
    limit: int | None = None
    careers: Sequence[CareerFilter] = ()

    def __post_init__(self) -> None:
        if not self.metrics:
            raise InvalidRequest("Ask for at least one metric.")
        validate_names("metric", self.metrics, METRICS)
        validate_names("dimension", self.group_by, DIMENSIONS)
        validate_names(
            "sort key",
            [key.removeprefix("-") for key in self.order_by],
            [*self.metrics, *self.group_by],
        )
        if self.limit is not None and (self.limit < 0 or not self.order_by):
            raise InvalidRequest(
                "A limit must not be negative, and needs an order to say which rows are kept."
            )
        for dimension in self.dimensions:
            for metric in self.metrics:
                if METRICS[metric].fact not in DIMENSIONS[dimension].facts:
                    raise InvalidRequest(
                        f"Dimension {dimension!r} cannot be reached from metric {metric!r}."
                    )
        time_dims = [name for name in self.dimensions if DIMENSIONS[name].is_time]
        cumulative_metrics = [
            name for name in self.metrics if isinstance(METRICS[name], Cumulative)
        ]
        if cumulative_metrics and time_dims and not set(time_dims) & set(self.group_by):
            raise InvalidRequest(
                f"{cumulative_metrics[0]!r} runs from the start of the data, so a filter on time only picks the seasons to show. "
                f"Group by {time_dims[0]!r} as well."
            )

    @property
    def models(self) -> set[str]:
        """The marts that this request reads from."""
        facts = {
            METRICS[name].fact.model
            for name in (
                *self.metrics,
                *(career_filter.metric for career_filter in self.careers),
            )
        }
        return facts | {
            ROSTER for name in self.dimensions if DIMENSIONS[name].on_roster
        }

    @property
    def dimensions(self) -> list[str]:
        """All dimensions used for grouping or filtering."""
        filter_dims = (
            dimension.name
            for condition in self.where
            for dimension in condition.dimensions
        )
        return list(dict.fromkeys([*self.group_by, *filter_dims]))

    @property
    def headings(self) -> dict[str, str]:
        """The output column name of each grouping dimension: its short name, or its full name on a collision."""
        short_names = {name: DIMENSIONS[name].column for name in self.group_by}
        name_counts = Counter(short_names.values())
        return {
            name: column if name_counts[column] == 1 else name
            for name, column in short_names.items()
        }


def reachable_dimensions(metrics: Sequence[str]) -> list[str]:
    """Return the dimensions that all of the given metrics can be grouped or filtered by."""
    validate_names("metric", metrics, METRICS)
    facts = {METRICS[name].fact for name in metrics}
    return [
        name
        for name, dimension in DIMENSIONS.items()
        if facts.issubset(dimension.facts)
    ]


def validate_names(
    kind: str, names: Sequence[str], valid_names: Collection[str]
) -> None:
    """Raise ``InvalidRequest`` for unknown or duplicate names, suggesting a close match if there is one."""
    if isinstance(names, str):
        raise InvalidRequest(f"Give a list of names, not the text {names!r}.")
    for name, count in Counter(names).items():
        if name not in valid_names:
            suggestion = "".join(
                f" Did you mean {match!r}?"
                for match in get_close_matches(name, valid_names, n=1)
            )
            raise InvalidRequest(f"Unknown {kind} {name!r}.{suggestion}")
        if count > 1:
            raise InvalidRequest(f"The {kind} {name!r} is named more than once.")
