"""Join accidents, vehicles and casualties into one labelled row per casualty."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from crashlens.design import FEATURES, LABELS, SEVERITY, SEVERITY_LABELS
from crashlens.functions.dates import parse_date
from crashlens.functions.sql import is_in
from crashlens.operators.cleaning import recode_label
from crashlens.operators.joins import (
    HotKeys,
    find_hot_keys,
    join_to_parent,
    prefix_conflicting_columns,
    with_place,
    drop_position_columns,
)
from crashlens.operators.versions import get_latest_versions
from crashlens.schema import (
    ACCIDENT_KEY,
    ACCIDENTS,
    CASUALTIES,
    JOINED_KEY,
    VEHICLE_KEY,
    Reports,
)
from crashlens.session import run_concurrently
from crashlens.sources.storage import materialize

ACCIDENT_FEATURES = tuple(name for name in FEATURES if name in ACCIDENTS.fields)
VEHICLE_FEATURES = tuple(name for name in FEATURES if name not in ACCIDENTS.fields)

# Tie-breakers for accident versions with the same timestamp, in priority order.
_ACCIDENT_TIEBREAK_COLUMNS = tuple(
    dict.fromkeys((SEVERITY, "speed_limit", "light_conditions", *ACCIDENT_FEATURES))
)

# Columns needed to identify, label and score a joined casualty.
CASUALTY_COLUMNS = (*JOINED_KEY, SEVERITY, *FEATURES)

ACCIDENT_YEAR = f"year({parse_date('accident_date')}) AS accident_year"


def build_severity_filter(*labels: int) -> str:
    """Build a predicate on the raw severity column that can be pushed down to a Parquet scan."""
    severities = sorted({*LABELS, *SEVERITY_LABELS})
    return is_in(
        SEVERITY, (s for s in severities if SEVERITY_LABELS.get(s, s) in labels)
    )


def label_accidents(accidents: DataFrame) -> DataFrame:
    """Keep accidents known to be fatal or non-fatal and replace their severity with `label`."""
    return recode_label(
        accidents.filter(build_severity_filter(*LABELS)), SEVERITY, SEVERITY_LABELS
    )


def join_vehicles(accidents: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Join vehicles to accidents, returning one row per vehicle and accident version."""
    hot_accident_keys = find_hot_keys(accidents, ACCIDENT_KEY)
    accidents = prefix_conflicting_columns(
        accidents, vehicles, ACCIDENT_KEY, "accident_"
    )
    return join_to_parent(
        vehicles, accidents, ACCIDENT_KEY, hot_parents=hot_accident_keys
    )


class ParentSkew(NamedTuple):
    """Hot keys of the accident and vehicle tables, reusable across joins with those tables."""

    resent_accidents: HotKeys
    resent_vehicles: HotKeys
    many_vehicles: HotKeys

    @classmethod
    def of(cls, accidents: DataFrame, vehicles: DataFrame) -> "ParentSkew":
        accident_skew, vehicle_skew = run_concurrently(
            accidents.sparkSession,
            lambda: find_hot_keys(accidents, ACCIDENT_KEY),
            lambda: find_hot_keys(vehicles, VEHICLE_KEY, ACCIDENT_KEY),
        )
        return cls(*accident_skew, *vehicle_skew)


def join_reports(
    reports: Reports,
    accidents_first: bool = False,
    skew: ParentSkew | None = None,
    between: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join each casualty to its matching accident and vehicle. Duplicate keys fan out.

    Both parent tables are joined to casualties, so vehicles, the largest table, is only shuffled by
    its full key, which naturally distributes the vehicles of a hot accident. Vehicles are joined
    first because they add fewer columns to the next shuffle. Set `accidents_first` if an accident
    filter will drop most rows, so that Spark applies it between the two joins. Use `between` for
    any other transformation at that point. Each table is probed for hot keys once; accidents and
    vehicles are skipped if `skew` is provided.

    For conflicting column names such as `received_at`, the casualty column keeps its name and the
    others are prefixed with `accident_` or `vehicle_`.
    """
    accidents, vehicles, casualties = reports
    (casualty_skew_by_vehicle, casualty_skew_by_accident), parent_skew = (
        run_concurrently(
            casualties.sparkSession,
            lambda: find_hot_keys(casualties, VEHICLE_KEY, ACCIDENT_KEY),
            lambda: skew or ParentSkew.of(accidents, vehicles),
        )
    )
    if any(
        hot_keys.lanes
        for hot_keys in (
            casualty_skew_by_vehicle,
            casualty_skew_by_accident,
            *parent_skew,
        )
    ):
        accidents, vehicles, casualties = map(with_place, reports, Reports._fields)
    hot_accident_keys, hot_vehicle_keys, vehicle_skew_by_accident = parent_skew

    def join_to_vehicles(df: DataFrame, *hot_keys: HotKeys) -> DataFrame:
        parent_df = prefix_conflicting_columns(vehicles, df, VEHICLE_KEY, "vehicle_")
        return join_to_parent(
            df, parent_df, VEHICLE_KEY, hot=hot_keys, hot_parents=[hot_vehicle_keys]
        )

    def join_to_accidents(df: DataFrame, *hot_keys: HotKeys) -> DataFrame:
        parent_df = prefix_conflicting_columns(accidents, df, ACCIDENT_KEY, "accident_")
        return join_to_parent(
            df, parent_df, ACCIDENT_KEY, hot=hot_keys, hot_parents=[hot_accident_keys]
        )

    # Hot keys in the table joined first can fan out and skew the second join.
    if accidents_first:
        intermediate_df = between(
            join_to_accidents(casualties, casualty_skew_by_accident)
        )
        return drop_position_columns(
            join_to_vehicles(
                intermediate_df, casualty_skew_by_vehicle, hot_accident_keys
            )
        )
    intermediate_df = between(join_to_vehicles(casualties, casualty_skew_by_vehicle))
    return drop_position_columns(
        join_to_accidents(
            intermediate_df, casualty_skew_by_accident, vehicle_skew_by_accident
        )
    )


def join_labelled_casualties(
    reports: Reports, accidents_first: bool = False, skew: ParentSkew | None = None
) -> DataFrame:
    """Return the joined casualties of the accidents selected by `label_accidents`."""
    labelled_reports = reports._replace(accidents=label_accidents(reports.accidents))
    return join_reports(labelled_reports, accidents_first, skew)


def join_latest_versions(reports: Reports) -> DataFrame:
    """Join the latest version of each report, returning `CASUALTY_COLUMNS` and three timestamps.

    Casualties with a null reference cannot be deduplicated, so all of them are treated as current.
    """
    accidents = get_latest_versions(
        reports.accidents, ACCIDENT_KEY, _ACCIDENT_TIEBREAK_COLUMNS
    )
    vehicles = get_latest_versions(reports.vehicles, VEHICLE_KEY, VEHICLE_FEATURES)
    with_reference_df = reports.casualties.filter("casualty_reference IS NOT NULL")
    with_reference_df = get_latest_versions(
        with_reference_df, CASUALTIES.key, ["vehicle_reference"]
    )
    null_reference_df = reports.casualties.filter("casualty_reference IS NULL").select(
        with_reference_df.columns
    )
    # Materialize so that the hot-key probe does not recompute the deduplication.
    casualties = materialize(
        with_reference_df.union(null_reference_df), "current-casualties"
    )
    # The parent tables have one row per key, so they cannot cause skew or fan-out.
    no_skew = ParentSkew(*(HotKeys((), {}) for _ in ParentSkew._fields))
    return join_reports(Reports(accidents, vehicles, casualties), skew=no_skew)
