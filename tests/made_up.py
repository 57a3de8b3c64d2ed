"""Synthetic report data for tests, including deliberately corrupted records."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crashlens.schema import (
    ACCIDENTS,
    CASUALTIES,
    CODEBOOK_DDL,
    CSV_LINES_DDL,
    REPORT_TABLES,
    VEHICLES,
    Table,
)

START_TIME = datetime(2020, 1, 1)

SCHEMAS = {table.name: table.stored_ddl for table in REPORT_TABLES} | {
    "csv_lines": CSV_LINES_DDL,
    "codebook": CODEBOOK_DDL,
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_VALUES = {"int": 1, "bigint": 1, "double": 1.5, "string": "x"}


def make_report(table: Table, **overrides) -> dict:
    """Build a row of default values with the given column overrides."""
    defaults = {
        name: _DEFAULT_VALUES[sql_type] for name, sql_type in table.fields.items()
    }
    return defaults | {"received_at": START_TIME} | overrides


def make_csv_line(table: Table, **overrides: str) -> str:
    """Build a CSV line of default values, overriding the given fields with unescaped text."""
    row = make_report(table, **overrides)
    return ",".join(str(row[name]) for name in table.fields)


def add_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Write the rows to a new Parquet file in the table's directory."""
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"part-{part_number}.parquet")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all five tables; those not given are empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def make_single_casualty_tables(accidents: list[dict]) -> dict[str, list[dict]]:
    """Build tables with one vehicle and one casualty for each given accident."""
    keys = [{"accident_index": f"A{i}"} for i in range(len(accidents))]
    return {
        "accidents": [
            make_report(ACCIDENTS, **key, **values)
            for key, values in zip(keys, accidents)
        ],
        "vehicles": [make_report(VEHICLES, **key) for key in keys],
        "casualties": [make_report(CASUALTIES, **key) for key in keys],
    }


_INDEXES = [None, "", " A1", "A1 ", "a1", "2.02E+13", "20141E000012"]
_INDEXES += ['é"|,', "\U0001d538", "\uff21"]
_DATES = [
    *(
        f"{day:02}/{month:02}/{year}"
        for day, month in ((1, 1), (2, 11))
        for year in (2017, 2019)
    ),
    *(
        "29/02/2020",
        "29/02/2019",
        "31/04/2018",
        "1/1/2018",
        "2018-01-01",
        "01/01/0000",
        "",
    ),
    *("10/10/1582", "31/12/9999"),
    *("01/01/2018 ", "01/01/2018\n", "\u0660\u0661/01/2018", None),
]
_TEXTS = [
    None,
    "",
    " padded ",
    'said "stop", twice',
    "back\\slash\\",
    "two\nlines",
    "NULL",
    "ž",
]
_DOUBLES = [
    None,
    -1.0,
    0.0,
    51.25,
    52.5,
    53.75,
    float("nan"),
    float("inf"),
    float("-inf"),
]
_JOIN_WINDOW_BOUNDARIES = (timedelta(days=30), timedelta(days=30, microseconds=1))
_ARRIVAL_OFFSETS = [timedelta(0)] * 6 + [
    sign * delay for sign in (1, -1) for delay in _JOIN_WINDOW_BOUNDARIES
]

# Columns whose mode is the missing-value code or null, or that are constant, all null or at type limits.
_SPECIAL_CODES = {
    "accident_severity": [1] * 12 + [2, 3] * 6 + [0, 4, -1, None],
    "police_force": [101, 101, 102, 103, -1, None],
    "speed_limit": [30] * 9 + [40, 50, 60, 60, 70, -1, None, -7],
    "hit_object_off_carriageway": [-1] * 5 + [0, 0, 11, 12],
    "junction_detail": [3] * 6 + [0, 0, 9, 19, -1],
    "age_of_driver": [-1, -1, -1, 30, 40],
    "driver_deprivation_decile": [None, None, None, -1, 5],
    "engine_capacity_cc": [2**31 - 1, -(2**31), 1598],
    "road_type": [6],
    "road_worker": [-1],
    "towing_and_articulation": [None],
    "left_hand_drive": [1, None],
}
_CODES = [0] * 8 + [1] * 10 + [2, 3, 4, 5, 9] * 2 + [-1, None]


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Build small tables with edge-case keys and values, duplicates, orphans and one hot join key."""
    rng = random.Random(seed)

    def make_random_row(table: Table, **overrides) -> dict:
        choices = {"int": _CODES, "bigint": [1], "double": _DOUBLES, "string": _TEXTS}
        row = {
            n: rng.choice(_SPECIAL_CODES.get(n, choices[t]))
            for n, t in table.fields.items()
        }
        return row | overrides

    tables = {table.name: [] for table in REPORT_TABLES}

    def add_rows(table: Table, **overrides) -> None:
        rows = tables[table.name]
        random_value = rng.random()
        if random_value > 0.03:
            rows.append(make_random_row(table, **overrides))
        if random_value > 0.9:
            rows.append(
                rows[-1] if random_value > 0.95 else make_random_row(table, **overrides)
            )

    for index in [*_INDEXES, "HOT", *(f"A{i}" for i in range(400))]:
        received_at = START_TIME + timedelta(hours=rng.randrange(24 * 500))
        time_fields = {"accident_date": rng.choice(_DATES), "received_at": received_at}
        add_rows(ACCIDENTS, accident_index=index, **time_fields)
        if rng.random() < 0.1:
            add_rows(
                ACCIDENTS,
                accident_index=index,
                **time_fields | {"received_at": START_TIME},
            )
        vehicles = (
            range(2**32, 2**32 + 400)
            if index == "HOT"
            else range(1, rng.randrange(2, 5))
        )
        for vehicle in vehicles:
            vehicle_reference = rng.choice([vehicle] * 30 + [None])
            key = {"accident_index": index, "vehicle_reference": vehicle_reference}
            add_rows(
                VEHICLES, **key, received_at=received_at + rng.choice(_ARRIVAL_OFFSETS)
            )
            for _ in range(rng.randrange(3)):
                casualty = {"casualty_reference": rng.choice([1, 2, 3, 4, 5, None])}
                add_rows(
                    CASUALTIES,
                    **key,
                    **casualty,
                    received_at=received_at + rng.choice(_ARRIVAL_OFFSETS),
                )
    tables["accidents"].append(make_report(ACCIDENTS, police_force=999, speed_limit=-1))
    tables["accidents"].append(
        make_report(ACCIDENTS, accident_index="A7", speed_limit=300)
    )
    for rows in tables.values():
        rng.shuffle(rows)

    codes_by_field = {
        "speed_limit": [30, 60],
        "junction_detail": [-1, 3],
        "road_type": [6],
    }
    codes_by_field |= {
        "casualty_class": [1],
        "vehicle_reference": [1],
        "Light_Conditions": [1],
    }
    codebook = [
        {"field_name": name, "code": code, "meaning": f"{name} {code}"}
        for name, codes in codes_by_field.items()
        for code in codes
    ]
    return tables | {
        "csv_lines": _make_edge_case_lines(tables, rng),
        "codebook": codebook,
    }


def _make_edge_case_lines(
    tables: dict[str, list[dict]], rng: random.Random
) -> list[dict]:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = any(char in text for char in ',"') or rng.random() < 0.02
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    numeric_cases = [
        "+1",
        " 1",
        "1 ",
        "1\n",
        "1.0",
        "1e3",
        "-",
        "-0",
        "0" * 30 + "7",
        "n/a",
        "\u0661",
    ]
    numeric_cases += [
        str(limit + offset) for limit in (2**31, 2**63) for offset in (-1, 0)
    ]
    numeric_cases += [
        str(-limit - offset) for limit in (2**31, 2**63) for offset in (0, 1)
    ]
    numeric_cases += [
        '"3"',
        '""',
        '"3',
        '3"',
        '"3"x',
        '"""3"""',
        '"1,2"',
        ".5",
        "5.",
        "9" * 400,
    ]
    lines = [("Accidents", make_csv_line(ACCIDENTS)), ("weather", "1,2")]
    for table in REPORT_TABLES:
        texts = [
            ",".join(format_field(row[name]) for name in table.fields)
            for row in tables[table.name]
        ]
        valid_line, (_, second_col, _, fourth_col, *_) = (
            make_csv_line(table),
            table.fields,
        )
        texts += [
            make_csv_line(table, **{name: text})
            for name in (second_col, fourth_col)
            for text in numeric_cases
        ]
        texts += [
            "",
            " ",
            "Accident_Index,x",
            "\ufeffAccident_Index",
            "accident_index,x",
        ]
        texts += [
            valid_line + ",",
            valid_line[:9],
            valid_line.replace(",", ";"),
            "\ufeff" + valid_line,
            "\ufeff",
        ]
        texts += [
            "," * (len(table.fields) - 1),
            make_csv_line(table, **{second_col: "a", fourth_col: "b"}),
        ]
        texts += [
            make_csv_line(table, accident_index='"' + 'long "" remark, ' * 5000 + '"')
        ]
        lines += [(table.name, text) for text in texts]
    return [
        {
            "line_id": line_id,
            "file_kind": kind,
            "file_name": f"file_{rng.randrange(3)}.csv",
            "line_text": text,
            "received_at": START_TIME,
        }
        for line_id, (kind, text) in enumerate(lines)
    ]
