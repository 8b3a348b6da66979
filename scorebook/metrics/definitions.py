"""Fact, dimension and metric definitions shared by all reports.

A metric is computed in two steps: ``parts`` computes partial aggregates over a fact table, and ``value`` merges them
into the final value. Between the steps the query may join the roster or union the aggregates of several facts.
"""

from dataclasses import dataclass, replace
from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.models.totals import total_name, total_type

MILLION = 1e6


@dataclass(frozen=True)
class Fact:
    """A mart table that metrics are computed from. ``entity`` names its grain and prefixes its own dimensions."""

    model: str
    entity: str
    attributes: tuple[str, ...]


CONTRACTS = Fact(
    "fct_player_salaries",
    "player_salary",
    ("position", "is_pitcher", "team_name", "league", "division"),
)
PLAYER_SEASONS = Fact(
    "player_performance_analysis", "player_season", ("full_name", "position")
)
FACTS = (CONTRACTS, PLAYER_SEASONS)

ROSTER = "dim_roster"
MART_MODELS = (ROSTER, *(fact.model for fact in FACTS))

PLAYER = "player"
ROSTER_ATTRIBUTES = (
    "full_name",
    "position",
    "position_abbreviation",
    "is_pitcher",
    "team_name",
    "league",
    "division",
)


@dataclass(frozen=True)
class Dimension:
    """A column to group or filter by, read from the supported fact tables or joined from the roster by player."""

    name: str
    column: str
    facts: tuple[Fact, ...] = FACTS
    on_roster: bool = False

    @property
    def is_time(self) -> bool:
        return self.column == "season_date"

    @property
    def value_type(self) -> type:
        return {"season_date": date, "is_pitcher": bool}.get(self.column, str)


def _build_fact_dimensions(fact: Fact) -> list[Dimension]:
    columns = {name: name for name in (*fact.attributes, "season_date")}
    columns |= {"season_date__year": "season_date", PLAYER: "player_id"}
    return [
        Dimension(fact.entity, f"{fact.entity}_id", (fact,)),
        *(
            Dimension(f"{fact.entity}__{name}", column, (fact,))
            for name, column in columns.items()
        ),
    ]


# Both fact tables are at season grain, so year is the only supported time grain.
DIMENSIONS = {
    dimension.name: dimension
    for dimension in (
        Dimension("metric_time", "season_date"),
        Dimension("metric_time__year", "season_date"),
        Dimension(PLAYER, "player_id"),
        *(
            Dimension(f"{PLAYER}__{column}", column, on_roster=True)
            for column in ROSTER_ATTRIBUTES
        ),
        *_build_fact_dimensions(CONTRACTS),
        *_build_fact_dimensions(PLAYER_SEASONS),
    )
}


@dataclass(frozen=True)
class SimpleMetric:
    """A single aggregate of a fact column, divided by ``unit`` if set. Sums and counts are 0 for empty input."""

    name: str
    fact: Fact
    aggregation: Literal["sum", "count", "average", "max"]
    column: str
    description: str
    data_type: str = "bigint"
    unit: float | None = None

    def parts(self) -> dict[str, Column]:
        column = F.col(self.column)
        if self.aggregation == "average":
            return {
                f"{self.name}_sum": F.sum(column.cast("double")),
                f"{self.name}_count": F.count(column),
            }
        agg_func = {"sum": F.sum, "count": F.count, "max": F.max}[self.aggregation]
        return {
            f"{self.name}_{self.aggregation}": agg_func(
                column.cast("double") if self.unit else column
            )
        }

    def value(self) -> Column:
        if self.aggregation == "average":
            combined = F.try_divide(
                F.sum(f"{self.name}_sum"), F.sum(f"{self.name}_count")
            )
        elif self.aggregation == "max":
            combined = F.max(f"{self.name}_max")
        else:
            combined = F.coalesce(F.sum(f"{self.name}_{self.aggregation}"), F.lit(0))
        return (combined / self.unit if self.unit else combined).cast(self.data_type)


@dataclass(frozen=True)
class RatioMetric:
    """The ratio of two metrics from the same fact table; null if the denominator is 0."""

    name: str
    numerator: SimpleMetric
    denominator: SimpleMetric
    description: str

    @property
    def fact(self) -> Fact:
        return self.numerator.fact

    def parts(self) -> dict[str, Column]:
        return self.numerator.parts() | self.denominator.parts()

    def value(self) -> Column:
        return F.try_divide(
            self.numerator.value().cast("double"), self.denominator.value()
        )


@dataclass(frozen=True)
class Cumulative:
    """A metric aggregated over all seasons to date, for each time spine year starting from the first with data.

    If the request does not group by season, it equals the base metric over the filtered rows.
    """

    name: str
    base: SimpleMetric
    description: str

    @property
    def fact(self) -> Fact:
        return self.base.fact

    def parts(self) -> dict[str, Column]:
        return replace(self.base, name=self.name).parts() | {
            f"{self.name}_rows": F.count("*")
        }

    def value(self) -> Column:
        return F.when(
            F.count(f"{self.name}_rows") > 0, replace(self.base, name=self.name).value()
        )


Metric = SimpleMetric | RatioMetric | Cumulative


def _average_metric(
    name: str, fact: Fact, column: str, description: str, unit: float | None = None
) -> SimpleMetric:
    return SimpleMetric(name, fact, "average", column, description, "double", unit)


def _total_metric(stat: str, description: str) -> SimpleMetric:
    return SimpleMetric(
        total_name(stat),
        PLAYER_SEASONS,
        "sum",
        total_name(stat),
        description,
        total_type(stat),
    )


_SALARY = SimpleMetric("total_salary", CONTRACTS, "sum", "salary", "Dollars paid")
_HOME_RUNS = _total_metric("home_runs", "Home runs")
_WINS = _total_metric("win", "Games won by pitchers")
_LOSSES = _total_metric("loss", "Games lost by pitchers")

METRICS: dict[str, Metric] = {
    metric.name: metric
    for metric in (
        _SALARY,
        _average_metric(
            "average_salary", CONTRACTS, "salary", "Mean pay of a contract"
        ),
        SimpleMetric(
            "max_salary", CONTRACTS, "max", "salary", "Pay of the dearest contract"
        ),
        SimpleMetric(
            "total_salary_millions",
            CONTRACTS,
            "sum",
            "salary",
            "Millions of dollars paid",
            "double",
            MILLION,
        ),
        _average_metric(
            "average_salary_millions",
            CONTRACTS,
            "salary",
            "Mean pay of a contract, in millions",
            MILLION,
        ),
        SimpleMetric(
            "contract_count",
            CONTRACTS,
            "count",
            "player_salary_id",
            "Contracts that name a player and a year",
        ),
        _HOME_RUNS,
        _total_metric("hits", "Hits"),
        _total_metric("runs", "Runs"),
        _total_metric("rbi", "Runs batted in"),
        _total_metric("stolen_bases", "Stolen bases"),
        _WINS,
        _LOSSES,
        _total_metric("save", "Games saved by pitchers"),
        _total_metric("strikeouts_pitched", "Batters struck out"),
        _total_metric("innings_pitched", "Innings pitched, added as plain decimals"),
        RatioMetric("win_loss_ratio", _WINS, _LOSSES, "Wins for each loss"),
        _average_metric(
            "average_batting_average",
            PLAYER_SEASONS,
            "season_batting_average",
            "Mean of the seasons' averages",
        ),
        _average_metric(
            "average_era",
            PLAYER_SEASONS,
            "season_era",
            "Mean of the seasons' earned run averages",
        ),
        _average_metric(
            "salary_per_hit",
            PLAYER_SEASONS,
            "cost_per_hit",
            "Mean of the seasons' pay per hit",
        ),
        _average_metric(
            "salary_per_home_run",
            PLAYER_SEASONS,
            "cost_per_home_run",
            "Mean of the seasons' pay per home run",
        ),
        _average_metric(
            "salary_per_win",
            PLAYER_SEASONS,
            "cost_per_win",
            "Mean of the seasons' pay per win",
        ),
        Cumulative("cumulative_salary", _SALARY, "Dollars paid to date"),
        Cumulative("cumulative_home_runs", _HOME_RUNS, "Home runs to date"),
    )
}
