import hashlib
from pathlib import Path

import pytest

from claimsift.errors import (
    NoUsableSource,
    OverlappingLocations,
    VerificationFailed,
)
from claimsift.plans.exact_copy import land_exact_copy
from tests.support import assert_rows, write_files

# Synthetic delivery covering edge cases in column names and values.
DELIVERY_CSV = ' a ,"b,c",,A,a\n x ,"q""\\",é,,?\n\n1\n1\n,,,,\n1,2,3,4,5,6\n'
HEADER = [" a ", "b,c", "", "A", "a"]
RECORDS = [
    (" x ", 'q"\\', "é", None, "?"),
    *[("1", None, None, None, None)] * 2,
    (None,) * 5,
    tuple("12345"),
]


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.fixture
def source(tmp_path):
    return write_files(tmp_path / "source", {"1.csv": DELIVERY_CSV})


@pytest.fixture
def target(tmp_path):
    return write_files(
        tmp_path / "target", {"old.csv": "old\n1\n", "deep/old.csv": "old\n2\n"}
    )


def test_exact_copy_preserves_file_names_and_bytes(spark, tmp_path, target):
    files = {
        "a b%20é/1.csv": b'\xef\xbb\xbf"x\n\n\xe9"\r\n',
        "empty": b"",
        "2.gz": b"x\n" * 10**6,
    }
    files["twin.csv"] = files["2.gz"]
    source = write_files(tmp_path / "source", dict.fromkeys([*files, "_SUCCESS"], ""))
    for name, content in files.items():
        Path(source, name).write_bytes(content)
    assert_rows(
        land_exact_copy(spark, source, target),
        [
            (n, len(c), c.count(b"\n"), hashlib.sha256(c).hexdigest())
            for n, c in files.items()
        ],
    )
    assert read_folder_contents(target) == {
        Path(target, name): content for name, content in files.items()
    }


@pytest.mark.parametrize(
    "change", [{"1.csv": DELIVERY_CSV.replace("?", "!")}, {"2.csv": ""}]
)
def test_failed_exact_copy_leaves_target_unchanged(
    spark, tmp_path, source, target, change
):
    def corrupt_staged_copy(staging_path):
        write_files(Path(staging_path.removeprefix("file:")), change)

    original_contents = read_folder_contents(tmp_path)
    with pytest.raises(VerificationFailed):
        land_exact_copy(spark, source, target, corrupt_staged_copy)
    with pytest.raises(NoUsableSource):
        land_exact_copy(spark, str(tmp_path / "absent"), target)
    with pytest.raises(OverlappingLocations):
        land_exact_copy(spark, f"{target}/deep", target)
    assert read_folder_contents(tmp_path) == original_contents
