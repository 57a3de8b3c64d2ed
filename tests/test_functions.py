"""Tests for the SQL expression builders. All test data is synthetic."""

import csv
import io
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashlens.functions import codes, csv_text, dates, draws, sql
from crashlens.operators.frames import create_local_df
from tests.comparison import hash_to_unit_interval


def evaluate_expr(
    spark, expression: str, values: list, sql_type: str = "string"
) -> list:
    rows = (
        create_local_df(spark, zip(values), f"x {sql_type}")
        .selectExpr(expression)
        .collect()
    )
    return [value for (value,) in rows]


def test_literals_round_trip(spark):
    values = [
        None,
        "it's",
        "back\\slash",
        "${x}",
        -3,
        2**63 - 1,
        -(2**63),
        0.1,
        -1e-300,
        math.inf,
    ]
    assert list(spark.range(1).selectExpr(*map(sql.literal, values)).first()) == values


def test_quoted_identifiers_resolve_to_columns(spark):
    names = ["1st", "a.b", "area_(km)", "back`tick"]
    df = spark.sql("SELECT 1, 2, 3, 4").toDF(*names)
    assert df.selectExpr(*map(sql.quote, names)).first() == (1, 2, 3, 4)


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expr(spark, codes.finite_or_null("x"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    assert evaluate_expr(spark, dates.parse_date("x"), ["29/02/2020"]) == [
        date(2020, 2, 29)
    ]
    invalid = [
        "29/02/2019",
        "1/02/2020",
        "2020-02-01",
        "01/02/2020\n",
        "01/13/2020",
        "01/01/0000",
    ]
    invalid += ["", None]
    assert evaluate_expr(spark, dates.parse_date("x"), invalid) == [None] * len(invalid)


def test_draw_below_uses_exclusive_upper_bound(spark):
    digest = draws.key_digest("salt", ["x"])
    draw = hash_to_unit_interval("salt", "A1")
    fractions = [0, draw, math.nextafter(draw, 1), 1]
    below_expr = sql.array(draws.draw_below(digest, fraction) for fraction in fractions)
    assert evaluate_expr(spark, below_expr, ["A1"]) == [[False, False, True, True]]
    assert evaluate_expr(spark, draws.digest_to_int(digest), ["A1"]) == [draw * 2**32]
    with pytest.raises(ValueError, match="between 0 and 1"):
        draws.draw_below(digest, 2)


_FIELDS = st.lists(st.text('a1 ,"\\\n;é', max_size=5), min_size=2, max_size=6)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(_FIELDS, min_size=20), st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
)
def test_csv_fields_round_trip(spark, records, quoting):
    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    parse_expr = f"transform({csv_text.split_fields('x')}, f -> {csv_text.parse_field('f', 'string')})"
    expected = [[field or None for field in fields] for fields in records]
    assert (
        evaluate_expr(spark, parse_expr, [to_csv_line(fields) for fields in records])
        == expected
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['"open,1', 'a"b,1', '"a"b,1', '1,"a" ', '1,"""', ' "a",1']
    assert evaluate_expr(spark, csv_text.split_fields("x"), lines) == [None] * len(
        lines
    )


def test_large_quoted_field_is_not_truncated(spark):
    field = 'a"",' * 250_000
    assert evaluate_expr(spark, csv_text.split_fields("x"), [f'1,"{field}"']) == [
        ["1", field]
    ]


def test_infers_narrowest_type(spark):
    expected = {
        "7": "int",
        "-2147483648": "int",
        "2147483648": "bigint",
        str(2**63): "double",
    }
    expected |= {
        "1.5": "double",
        "20141E000012": "double",
        "+1": "string",
        "1.": "string",
    }
    expected |= {"x": "string", "-": "string", "17:42": "string", "": None}
    type_name_expr = sql.name_at(csv_text.INFERRED_TYPES, csv_text.type_rank("x"))
    assert evaluate_expr(spark, type_name_expr, list(expected)) == list(
        expected.values()
    )
