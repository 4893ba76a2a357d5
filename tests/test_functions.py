import csv
import io
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from claimsift.functions.bins import EqualBins
from claimsift.functions.csv_text import Dialect
from claimsift.functions.labels import Bands, band, is_affirmative
from claimsift.functions.names import named
from claimsift.functions.numbers import finite, money_in_text, number_in_text
from claimsift.functions.text import fold, is_placeholder
from claimsift.functions.wide import without_whole_stage_codegen
from claimsift.session import create_small_df
from tests.support import INF, NAN, assert_rows, final_plan


@pytest.fixture
def maps(table):
    """Return a helper asserting that a column function maps each input to its expected output."""

    def assert_mapping(column_fn, data_type, cases):
        input_df = table(f"x {data_type}", [(value,) for value in cases])
        assert_rows(input_df.select("x", column_fn(F.col("x"))), cases.items())

    return assert_mapping


def test_bands_include_only_their_upper_edge(maps):
    in_range = {
        0.5: "<25",
        25.0: "<25",
        25.5: "25-35",
        45.0: "35-45",
        55.0: "45-55",
        100.0: "55+",
    }
    maps(band, "double", in_range | dict.fromkeys([None, NAN, INF, -1.0, 0.0, 100.5]))


@pytest.mark.parametrize("edges", [(0, 1), (0, 2, 1), (0, 1, 1)])
def test_bands_reject_missing_or_non_increasing_edges(edges):
    with pytest.raises(ValueError):
        Bands(edges, ("low", "high"))


def test_detects_affirmative_labels(maps):
    positives = dict.fromkeys(["Y", "NY", " Y", "yes", "yEs", "eyes"], True)
    maps(
        is_affirmative,
        "string",
        positives | dict.fromkeys(["y", "1", "true", "N", "", None], False),
    )
    maps(is_affirmative, "int", {1: False, None: False})


def test_non_finite_values_become_null(maps):
    maps(
        finite,
        "double",
        {1.5: 1.5, -1e308: -1e308} | dict.fromkeys([NAN, INF, -INF, None]),
    )


def test_parses_numeric_strings(maps):
    valid = {
        " 12 ": 12.0,
        "-.5": -0.5,
        "1E3": 1000.0,
        "7.": 7.0,
        "NaN": NAN,
        "-Infinity": -INF,
    }
    maps(
        number_in_text,
        "string",
        valid | dict.fromkeys(["$1,200", "12f", "0x10", "", "?", None]),
    )


def test_parses_currency_strings(maps):
    valid = {"$41,200": 41200.0, "-$40": -40.0, " $1,250.50 ": 1250.5, "7": 7.0}
    invalid = ["?", "NA", "", "$", "1e3", "1.", "7\n", "\N{ARABIC-INDIC DIGIT THREE}"]
    maps(money_in_text, "string", valid | dict.fromkeys(invalid))


def test_normalization_preserves_accents_and_inner_spaces(maps):
    decomposed = " E\N{COMBINING ACUTE ACCENT}lvarre "
    maps(
        fold,
        "string",
        {decomposed: "élvarre", "A  B": "a  b", "\tA": "\ta", " ": "", None: None},
    )


def test_placeholders_are_case_sensitive(maps):
    maps(
        is_placeholder,
        "string",
        {"": True, "  ": True, " ? ": True, "NA": True, "na": False},
    )


def ends_inside_quotes(line, starts_in_quotes):
    """Return whether Python's CSV reader treats the next line as a continuation of the record."""
    return (
        len(
            list(
                csv.reader([('"' if starts_in_quotes else "") + line + "\n", "next\n"])
            )
        )
        == 1
    )


@pytest.mark.parametrize("inside", [False, True])
def test_open_quote_detection_matches_csv_reader(table, maps, inside):
    lines = (
        "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
    )
    expected = {line: ends_inside_quotes(line, inside) for line in lines}
    maps(lambda line: Dialect().ends_in_quotes(line, inside), "string", expected)


@pytest.mark.parametrize("inside", [False, True])
@pytest.mark.parametrize(
    "dialect", [Dialect(), Dialect(";", "\\", "latin-1"), Dialect("§", "¤")]
)
def test_open_quote_detection_matches_for_bytes_and_text(table, dialect, inside):
    alphabet = {'"', dialect.separator, dialect.escape, "é"}
    lines = ("".join(chars) for n in range(7) for chars in product(alphabet, repeat=n))
    lines_df = table("line string", zip(lines))
    flagged_df = lines_df.select("line", dialect.ends_in_quotes(lines_df.line, inside))
    texts, expected = zip(*flagged_df.collect())
    encoded_lines = pa.array([text.encode(dialect.encoding) for text in texts])
    assert tuple(dialect.bytes_end_in_quotes(encoded_lines, inside)) == expected


def test_parses_long_quoted_field_without_truncation(maps):
    text = 'a",' * 100_000
    record = '1,"' + text.replace('"', '""') + '",2'
    dialect = Dialect()
    maps(
        lambda line: dialect.field_value(dialect.raw_fields(line)[1]),
        "string",
        {record: text},
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a," \\é', max_size=5), min_size=2, max_size=5), min_size=20
    )
)
def test_fields_round_trip_through_csv_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines_df = create_small_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    fields_df = lines_df.select(
        F.transform(Dialect().raw_fields(F.col("line")), Dialect().field_value)
    )
    assert_rows(
        fields_df, [([value or None for value in record],) for record in records]
    )


@pytest.mark.parametrize(
    "low, high", [(0.0, 62.0), (-1.0, 119.0), (0.1, 0.7), (1e10, 1e10 + 7)]
)
def test_binning_matches_numpy_at_and_near_edges(maps, low, high):
    bins = EqualBins.spanning(low, high, 30)
    edges = np.linspace(low, high, 31)
    assert bins.edges == edges.tolist()
    values = np.concatenate(
        [edges, np.nextafter(edges[1:], -INF), np.nextafter(edges[:-1], INF)]
    )
    expected = {float(x): int(np.histogram([x], edges)[0].argmax()) for x in values}
    maps(bins.index, "double", expected | dict.fromkeys([None, NAN, INF, low - 1]))


def test_degenerate_ranges(maps):
    maps(EqualBins.spanning(1e18, 1e18, 30).index, "double", {1e18: 29, None: None})
    assert EqualBins.spanning(None, None, 2).edges == [0.0, 0.5, 1.0]
    assert EqualBins.spanning(7.0, 7.0, 2).edges == [6.5, 7.0, 7.5]


@pytest.mark.parametrize(
    "name", ["claim.amt", "a, b", "it`s", " x ", "*", "${env:HOME}"]
)
def test_special_characters_in_column_names_are_escaped(table, name):
    assert_rows(
        table("a int, b int", [(1, 2)]).toDF(name, "b").select(named(name)), [(1,)]
    )


def test_projection_is_excluded_from_whole_stage_codegen(spark):
    doubled_df = spark.range(2).select(without_whole_stage_codegen(F.col("id") * 2))
    assert_rows(doubled_df, [(0,), (2,)])
    assert final_plan(doubled_df).startswith("Project")
