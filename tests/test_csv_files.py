"""Tests for reading CSV files. All file contents, including malformed records, are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from claimsift.errors import SPARK_ERRORS, EmptyDataset
from claimsift.functions.csv_text import Dialect
from claimsift.session import settings
from claimsift.sources.csv_files import read_header, read_text_columns
from claimsift.sources.headers import check_headers, read_by_name
from tests.support import CONTROL_CHAR_LINES, assert_rows, write_files

EDGE_CASE_LINES = {
    ' a , ,"x, ""y"""': (" a ", " ", 'x, "y"'),
    '?,"",NaN': ("?", None, "NaN"),
    'back\\,"slash\\",7" tear': ("back\\", "slash\\", '7" tear'),
    "#short": ("#short", None, None),
    "1,2,3,surplus": ("1", "2", "3"),
    ",,": (None, None, None),
    '1,"cut, off': ("1", "cut, off", None),
    "a,b,c": ("a", "b", "c"),
    "in\rside,駐車,end\r": ("in\rside", "駐車", "end"),
    'x,y,"quoted"\r': ("x", "y", "quoted"),
    "x,short\r": ("x", "short", None),
    "x,y,\r": ("x", "y", None),
    "\0x,y,z": ("\0x", "y", "z"),
} | CONTROL_CHAR_LINES


def with_file_basename(df):
    return df.withColumn("source_file", F.substring_index("source_file", "/", -1))


@pytest.fixture
def awkward(tmp_path):
    body = "\n \n\r\n".join(EDGE_CASE_LINES)
    return write_files(
        tmp_path, {"1.csv": f"\ufeff\n \t\na,b,c\n{body}", "2.csv": "x,y,z\n"}
    )


def test_reads_header_from_first_non_blank_file(spark, tmp_path):
    files = {
        "8.csv": "\n",
        "9.csv": '\ufeff"a,b", c.d,\r\n',
        "10.csv": "x\n" + "1\n" * 99,
    }
    assert read_header(spark, write_files(tmp_path / "odd name%20é", files)) == [
        "a,b",
        " c.d",
        "",
    ]
    with pytest.raises(EmptyDataset):
        read_header(spark, write_files(tmp_path / "blank", {"1.csv": " \n"}))


def test_unnamed_and_duplicate_columns_get_index_suffix(spark, tmp_path):
    path = write_files(tmp_path, {"1.csv": "id,,X,x,${env:HOME}\n1,2,3,4,5\n"})
    assert read_text_columns(spark, path).columns == [
        "id",
        "_c1",
        "X2",
        "x3",
        "$ {env:HOME}",
    ]


def test_reads_single_files_globs_and_compressed_files(spark, tmp_path):
    write_files(tmp_path, {"a.csv": "h\n1\n", "skip.txt": "h\n2\n"})
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"h\n3\n"))
    assert_rows(read_text_columns(spark, f"{tmp_path}/b.csv.gz"), [("3",)])
    assert_rows(read_text_columns(spark, f"{tmp_path}/*.csv*"), [("1",), ("3",)])


@pytest.fixture
def places(tmp_path):
    files = {
        "markers/_SUCCESS": "",
        "stubs/1.csv": "a,b\n\n",
        "stubs/2.csv": "",
        "cut_off/part-0.csv": "a\n1\n",
        "cut_off/_temporary/0/part-1.csv": "a\n2\n",
        "good/1.csv": "a,b\n",
        "good/2.csv": "a,b\n,\n",
    }
    write_files(tmp_path, files)
    return lambda *names: [str(tmp_path / name) for name in names]


@pytest.fixture
def brokers(tmp_path):
    bom_header = "\ufeffID, Age\r\n"
    files = {
        "plain.csv": "id,age\n1,30\n1,30\nid,age\nID,AGE\n",
        "marked.csv": f"{bom_header}2, 40\r\n{bom_header}3,\r\n",
        "swapped.csv": '\nage,"id"\n"5,""0""",4\n6\n',
        "extra.csv": "z,vehicle_age,,id,Id,,Z\nz,1,,5,6,,z\n",
        "blank.csv": "\n",
    }
    return write_files(tmp_path, files)


def test_reports_header_mismatches(spark, brokers):
    assert_rows(
        with_file_basename(check_headers(spark, brokers, ["id", "age"])),
        [
            ("plain.csv", 2, "", "", "", True),
            ("marked.csv", 2, "", "", "", True),
            ("swapped.csv", 2, "", "", "", False),
            ("extra.csv", 7, "age", "vehicle_age|z", "id|z", False),
            ("blank.csv", 0, "age|id", "", "", False),
        ],
    )


def test_columns_are_matched_by_name(spark, brokers, as_if_large):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        assert_rows(
            with_file_basename(read_by_name(spark, brokers, ["id", "age"])),
            [
                ("plain.csv", "1", "30"),
                ("plain.csv", "1", "30"),
                ("plain.csv", "ID", "AGE"),
            ]
            + [
                ("marked.csv", "2", " 40"),
                ("marked.csv", "3", None),
                ("extra.csv", "5", None),
            ]
            + [("swapped.csv", "4", '5,"0"'), ("swapped.csv", None, "6")],
        )


def test_reads_custom_dialect(spark, tmp_path):
    text = '"a;\\"";é\n"x\\\\";"1,\\"\n;"\nc:\\d;\n'
    (tmp_path / "1.csv").write_bytes(text.encode("latin-1"))
    path = str(tmp_path)
    dialect = Dialect(";", "\\", "latin-1", multiline=True)
    expected = [("x\\", '1,"\n;'), ("c:\\d", None)]
    assert read_header(spark, path, dialect) == ['a;"', "é"]
    assert_rows(read_text_columns(spark, path, dialect=dialect), expected)
    assert_rows(
        read_by_name(spark, path, ['a;"', "É"], dialect).drop("source_file"), expected
    )


@pytest.mark.parametrize("encoding", ["UTF-8", "US-ASCII"])
def test_undecodable_bytes_fail(spark, tmp_path, encoding):
    (tmp_path / "1.csv").write_bytes(b"a\ncaf\xe9\n")
    with pytest.raises(SPARK_ERRORS, match="INVALID_UTF8|MALFORMED_CHARACTER"):
        read_text_columns(
            spark, str(tmp_path), dialect=Dialect(encoding=encoding)
        ).collect()


@pytest.mark.parametrize(
    "options", [{"separator": '"'}, {"escape": ""}, {"encoding": "UTF-16"}]
)
def test_rejects_invalid_dialect_options(options):
    with pytest.raises(ValueError):
        Dialect(**options)
