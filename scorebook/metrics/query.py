"""Compile a metric request into a single lazy DataFrame."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.metrics.definitions import (
    DIMENSIONS,
    METRICS,
    PLAYER,
    ROSTER,
    Cumulative,
    Dimension,
    Fact,
)
from scorebook.metrics.request import CareerFilter, Condition, MetricRequest
from scorebook.models.spine import Spine
from scorebook.operators.frames import union_all
from scorebook.operators.joins import balanced_join
from scorebook.settings import DEFAULT_SETTINGS, Settings

# Flags rows that hold partial aggregates of cumulative metrics.
_IS_CUMULATIVE_COLUMN = "is_running"


def query_metrics(
    marts: Mapping[str, DataFrame],
    request: MetricRequest,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per group, with the requested dimensions followed by the requested metrics.

    Each fact table is pre-aggregated separately, then the results are unioned and aggregated again. This avoids fan-out
    between facts, merges their null groups into one row without an outer join, and joins the roster only once.

    Args:
        marts: The roster and fact tables, keyed by model name. Only those that the request needs are looked up.
    """
    partials_df = _build_partial_aggregates(
        marts, request, Spine.around(settings.run_date)
    )
    result = partials_df.groupBy(*request.group_by).agg(
        *(METRICS[name].value().alias(name) for name in request.metrics)
    )
    if request.order_by:
        result = result.orderBy(
            *map(_sort_order, [*request.order_by, *request.group_by])
        )
    if request.limit is not None:
        result = result.limit(request.limit)
    return result.toDF(*request.headings.values(), *request.metrics)


def _build_partial_aggregates(
    marts: Mapping[str, DataFrame], request: MetricRequest, spine: Spine
) -> DataFrame:
    """Build the filtered partial aggregates of all requested metrics, with a column per grouping dimension."""
    fact_aggregates = _aggregates_by_fact(request)
    has_cumulative = any(is_cumulative for _, is_cumulative in fact_aggregates)

    def is_post_agg_filter(condition: Condition) -> bool:
        """Defer roster filters, and time filters on running totals, which select years without truncating history."""
        return any(
            dimension.on_roster or (has_cumulative and dimension.is_time)
            for dimension in condition.dimensions
        )

    pre_agg_filters = [
        condition for condition in request.where if not is_post_agg_filter(condition)
    ]
    post_agg_filters = [
        condition for condition in request.where if is_post_agg_filter(condition)
    ]
    required_dims = list(
        dict.fromkeys(
            [
                *(DIMENSIONS[name] for name in request.group_by),
                *_get_filter_dimensions(post_agg_filters),
            ]
        )
    )
    roster_dims = [dimension for dimension in required_dims if dimension.on_roster]
    keys = [dimension for dimension in required_dims if not dimension.on_roster]
    if (roster_dims or request.careers) and DIMENSIONS[PLAYER] not in keys:
        keys.append(DIMENSIONS[PLAYER])

    partials_df = union_all(
        _aggregate_fact(
            marts[fact.model], aggregates, keys, pre_agg_filters
        ).withColumn(_IS_CUMULATIVE_COLUMN, F.lit(is_cumulative))
        for (fact, is_cumulative), aggregates in fact_aggregates.items()
    )
    for career_filter in request.careers:
        partials_df = partials_df.join(
            _get_qualifying_players(marts, career_filter), PLAYER, "left_semi"
        )
    if roster_dims:
        roster_df = marts[ROSTER].select(
            *_dimension_columns([DIMENSIONS[PLAYER], *roster_dims])
        )
        partials_df = balanced_join(
            partials_df, roster_df, [PLAYER], "left", uneven="right"
        )
    if has_cumulative:
        partials_df = _expand_cumulative_years(
            partials_df,
            [dimension.name for dimension in keys if dimension.is_time],
            spine,
        )
    return _apply_filters(partials_df, post_agg_filters)


def _aggregates_by_fact(
    request: MetricRequest,
) -> dict[tuple[Fact, bool], dict[str, Column]]:
    """Return the partial aggregate expressions, keyed by (fact, is_cumulative)."""
    groups_by_season = any(DIMENSIONS[name].is_time for name in request.group_by)
    fact_aggregates: dict[tuple[Fact, bool], dict[str, Column]] = {}
    for metric in (METRICS[name] for name in request.metrics):
        is_cumulative = groups_by_season and isinstance(metric, Cumulative)
        fact_aggregates.setdefault((metric.fact, is_cumulative), {}).update(
            metric.parts()
        )
    return fact_aggregates


def _aggregate_fact(
    fact_df: DataFrame,
    aggregates: Mapping[str, Column],
    keys: Sequence[Dimension],
    filters: Sequence[Condition],
) -> DataFrame:
    filtered_df = _apply_filters(
        fact_df.select(
            "*", *_dimension_columns([*keys, *_get_filter_dimensions(filters)])
        ),
        filters,
    )
    return filtered_df.groupBy(*(key.name for key in keys)).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def _get_qualifying_players(
    marts: Mapping[str, DataFrame], career_filter: CareerFilter
) -> DataFrame:
    career_df = query_metrics(marts, MetricRequest([career_filter.metric], [PLAYER]))
    return career_df.where(career_filter.condition()).select(
        *_dimension_columns([DIMENSIONS[PLAYER]])
    )


def _expand_cumulative_years(
    df: DataFrame, time_columns: Sequence[str], spine: Spine
) -> DataFrame:
    """Explode cumulative partial aggregates into one row per spine year they contribute to (at most twelve)."""
    is_cumulative = F.col(_IS_CUMULATIVE_COLUMN)
    source_season = F.col(time_columns[0])
    years = F.when(
        is_cumulative, F.lit(spine.season_dates()).cast("array<date>")
    ).otherwise(F.array(source_season))
    return (
        df.withColumn("counted_in", F.explode(years))
        .where(~is_cumulative | (source_season <= F.col("counted_in")))
        .withColumns(dict.fromkeys(time_columns, F.col("counted_in")))
    )


def _dimension_columns(dimensions: Iterable[Dimension]) -> list[Column]:
    return [
        F.col(dimension.column).alias(dimension.name)
        for dimension in dict.fromkeys(dimensions)
    ]


def _get_filter_dimensions(filters: Iterable[Condition]) -> list[Dimension]:
    return [dimension for condition in filters for dimension in condition.dimensions]


def _apply_filters(df: DataFrame, filters: Iterable[Condition]) -> DataFrame:
    for condition in filters:
        df = df.where(condition.condition())
    return df


def _sort_order(key: str) -> Column:
    return F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
