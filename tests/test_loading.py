from datetime import date

from pyspark.sql.types import StructType

from claimsift.plans.loading import load_with_quarantine
from tests.support import NAN, assert_rows, write_files

# Deliberately malformed records, each with its expected quarantine reason.
REJECTED_LINES = [
    ("x,1.5,2024-01-02", "too_few_fields", None),
    ('1,"1.5,2024-01-02,cut off', "too_few_fields", None),
    ("1,1.5,2024-01-02,a,", "too_many_fields", None),
    ("2147483648,?,2024-01-02,a", "bad_value", "n"),
    ("1, 1.5,2024-01-02,a", "bad_value", "x.y"),
    ("1,1.5,2023-02-30,a", "bad_value", "day"),
    ("1,1.5,2023-02-30,a", "bad_value", "day"),
    ("\x1a", "too_few_fields", None),
    ("1\r,,,z", "bad_value", "n"),
    ('"1\r",,,z', "bad_value", "n"),
    ("n,x.y,day,note", "bad_value", "n"),
]
VALID_LINES = ['+1,NaN,2024-02-29,"a, ""b"""', ",,,", '"2",1e3,,"cut, off', '3,,,"y\r"']


def test_each_record_is_either_accepted_or_quarantined(spark, tmp_path):
    schema = StructType.fromDDL("n int, `x.y` double, day date, note string")
    target = str(tmp_path / "load")
    lines = [
        "n,x.y,day,note",
        *VALID_LINES,
        " ",
        *(line for line, *_ in REJECTED_LINES),
    ]
    source = write_files(tmp_path / "source", {"1.csv": "\r\n".join(lines)})

    result = load_with_quarantine(spark, source, schema, target)

    assert_rows(result.quarantine.drop("source_file"), REJECTED_LINES)
    assert_rows(
        result.accepted.drop("source_file"),
        [
            (1, NAN, date(2024, 2, 29), 'a, "b"'),
            (None,) * 4,
            (2, 1000.0, None, "cut, off"),
        ]
        + [(3, None, None, "y\r")],
    )
    assert sum(row.n for row in result.outcome_counts().collect()) == len(
        VALID_LINES
    ) + len(REJECTED_LINES)

    write_files(tmp_path / "source", {"1.csv": "n,x.y,day,note\n7,,,\n"})
    rerun = load_with_quarantine(spark, source, schema, target)
    assert_rows(rerun.outcome_counts().drop("source_file"), [("ok", None, 1)])
