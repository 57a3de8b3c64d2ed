"""Schemas and natural keys of the three report tables."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

# Sentinel for a missing value in an integer column.
MISSING_CODE = -1

ACCIDENT_KEY = ("accident_index",)
VEHICLE_KEY = ("accident_index", "vehicle_reference")
CASUALTY_KEY = ("accident_index", "casualty_reference")
JOINED_KEY = ("accident_index", "vehicle_reference", "casualty_reference")


@dataclass(frozen=True)
class Table:
    """A report table definition. `fields` maps column names to Spark SQL types, in file order."""

    name: str
    key: tuple[str, ...]
    fields: dict[str, str]

    def columns_of(self, *sql_types: str) -> list[str]:
        return [name for name, sql_type in self.fields.items() if sql_type in sql_types]

    @property
    def coded_columns(self) -> list[str]:
        """The columns that hold codes or counts, as opposed to keys, coordinates and text."""
        return self.columns_of("int")

    @property
    def ddl(self) -> str:
        """The source schema as a DDL string."""
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.fields.items())

    @property
    def stored_ddl(self) -> str:
        """The stored schema as a DDL string: the source columns plus `received_at`."""
        return f"{self.ddl}, received_at timestamp_ntz"


def _fields(ddl: str) -> dict[str, str]:
    return dict(field.split() for field in ddl.split(","))


ACCIDENTS = Table(
    "accidents",
    ACCIDENT_KEY,
    _fields("""
        accident_index string, longitude double, latitude double, police_force int,
        accident_severity int, number_of_vehicles int, number_of_casualties int,
        accident_date string, day_of_week int, accident_time string,
        local_authority_district int, local_authority_highway string,
        first_road_class int, first_road_number int, road_type int, speed_limit int,
        junction_detail int, junction_control int, second_road_class int, second_road_number int,
        pedestrian_crossing_control int, pedestrian_crossing_facilities int,
        light_conditions int, weather_conditions int, road_surface_conditions int,
        special_conditions_at_site int, carriageway_hazards int, urban_or_rural_area int,
        did_police_officer_attend_scene_of_accident int, lsoa_of_accident_location string
    """),
)

VEHICLES = Table(
    "vehicles",
    VEHICLE_KEY,
    _fields("""
        accident_index string, vehicle_reference bigint, vehicle_type int,
        towing_and_articulation int, vehicle_manoeuvre int, restricted_lane int,
        junction_location int, skidding_and_overturning int, hit_object_in_carriageway int,
        vehicle_leaving_carriageway int, hit_object_off_carriageway int,
        first_point_of_impact int, left_hand_drive int, journey_purpose int,
        sex_of_driver int, age_of_driver int, age_band_of_driver int,
        engine_capacity_cc int, propulsion_code int, age_of_vehicle int,
        driver_deprivation_decile int, driver_home_area_type int
    """),
)

CASUALTIES = Table(
    "casualties",
    CASUALTY_KEY,
    _fields("""
        accident_index string, vehicle_reference bigint, casualty_reference bigint,
        casualty_class int, sex_of_casualty int, age_of_casualty int, age_band_of_casualty int,
        pedestrian_location int, pedestrian_movement int, car_passenger int,
        bus_or_coach_passenger int, road_worker int, casualty_type int,
        casualty_home_area_type int
    """),
)

REPORT_TABLES = (ACCIDENTS, VEHICLES, CASUALTIES)

CODEBOOK_DDL = "field_name string, code int, meaning string"
CSV_LINES_DDL = (
    "line_id bigint, file_kind string, file_name string, line_text string, "
    "received_at timestamp_ntz"
)


def report_columns(*sql_types: str) -> list[str]:
    """Return the distinct names of the columns of the given types across all report tables."""
    return list(
        dict.fromkeys(
            name for table in REPORT_TABLES for name in table.columns_of(*sql_types)
        )
    )


class Reports(NamedTuple):
    """One DataFrame per report table, in the order of `REPORT_TABLES`."""

    accidents: DataFrame
    vehicles: DataFrame
    casualties: DataFrame

    def by_table(self) -> list[tuple[Table, DataFrame]]:
        return list(zip(REPORT_TABLES, self))
