import pytest

from claimsift.errors import OverlappingLocations
from claimsift.plans.repairing import repair
from tests.support import INF, NAN, assert_rows

INPUT_SCHEMA = "case_id int, kind string, town string, amount double, note string"
REPAIR_OPTIONS = {"categories": ["kind", "town"], "measures": ["amount"], "by": "kind"}


def test_repair_applies_and_logs_every_change(table, tmp_path, as_if_large):
    rows = [
        (1, "Fire", "Aló", 1.0, "a"),
        (2, "Fire", "na", 2.0, None),
        (3, "?", "NA", 7.0, None),
    ]
    rows += [(4, " FIRE", "alo\u0301", NAN, None)] * 3
    rows += [(5, None, None, INF, None), (6, "Hail", " ", None, None)]
    paths = str(tmp_path / "repaired"), str(tmp_path / "changes")

    result = repair(table(INPUT_SCHEMA, rows), *paths, **REPAIR_OPTIONS)

    assert (result.rows_before, result.rows_after, result.copies_removed) == (8, 6, 2)
    assert_rows(
        result.repaired,
        [(*rows[0], 0), (*rows[1], 0), (3, None, None, 7.0, None, 2)]
        + [(4, "Fire", "Aló", 1.5, None, 3), (5, None, None, 7.0, None, 1)]
        + [(6, "Hail", None, None, None, 1)],
    )
    assert_rows(
        result.changes,
        [(3, "kind", "?", None), (3, "town", "NA", None), (6, "town", " ", None)]
        + [(4, "kind", " FIRE", "Fire"), (4, "town", "alo\u0301", "Aló")]
        + [(4, "amount", "NaN", "1.5"), (5, "amount", "Infinity", "7.0")],
    )
    rerun = repair(table(INPUT_SCHEMA), *paths, **REPAIR_OPTIONS)
    assert rerun.repaired.isEmpty() and rerun.changes.isEmpty()


def test_repair_does_not_overwrite_its_input(spark, table, tmp_path):
    path = str(tmp_path / "claims")
    table(INPUT_SCHEMA, [(1, "a", "b", 1.0, "c")]).write.parquet(path)
    with pytest.raises(OverlappingLocations):
        repair(
            spark.read.parquet(path), path, str(tmp_path / "changes"), **REPAIR_OPTIONS
        )
