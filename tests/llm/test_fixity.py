"""Tests for archive fixity checks. All archives and their corruption are synthetic."""

import gzip
import hashlib
import random
import shutil
from datetime import datetime, timezone

import pytest

from claimsift.errors import ConflictingWrite
from claimsift.llm.fixity import MerkleTree, audit_replicas, locate_damage
from claimsift.llm.warc import scan_records, write_archive
from tests.support import assert_rows

NOON = datetime(2024, 5, 6, 12, tzinfo=timezone.utc)
PAGE_SCHEMA = "url string, html string, file int"


def make_uncompressed_record(number, body):
    header = f"WARC/1.0\r\nWARC-Record-ID: <urn:x:{number}>\r\ncontent-length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def save(archive_dir, files):
    for name, records in files.items():
        (archive_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / name).write_bytes(b"".join(records))
    return str(archive_dir)


def test_writes_records_as_contiguous_gzip_members(spark, table, tmp_path):
    large_body = random.Random(1).randbytes(60_000).hex()
    rows = [
        (None, None, 1),
        ("http://x/é \r\n", large_body, 1),
        *[("http://y", "<p>\r\n\r\né", 1)] * 2,
    ]
    archive_dir = tmp_path / "an archive"
    files_df = write_archive(
        table(PAGE_SCHEMA, rows).coalesce(1),
        str(archive_dir),
        NOON,
        max_file_bytes=9_000,
    )
    assert [(row.n_records, row.n_bytes) for row in files_df.collect()] == [
        (2, path.stat().st_size) for path in sorted(archive_dir.iterdir())
    ]
    records = scan_records(spark, str(archive_dir)).orderBy("file", "offset").collect()
    assert [r.url for r in records[:3]] == [
        "about:blank",
        "http://x/%C3%A9%20%0D%0A",
        "http://y",
    ]
    assert len({record.record_id for record in records}) == 4
    for record, (_, html, _) in zip(records, rows, strict=True):
        compressed = (archive_dir / record.file).read_bytes()[record.offset :][
            : record.length
        ]
        header, block = gzip.decompress(compressed).split(b"\r\n\r\n", 1)
        assert hashlib.sha256(compressed).hexdigest() == record.digest
        assert (
            block == (html or "").encode() + b"\r\n\r\n"
            and b"2024-05-06T12:00:00Z" in header
        )
    with pytest.raises(ConflictingWrite):
        write_archive(table(PAGE_SCHEMA, rows), str(archive_dir), NOON)


def test_audit_locates_altered_corrupt_missing_and_unexpected_records(spark, tmp_path):
    rng = random.Random(2)
    raw = [make_uncompressed_record(n, rng.randbytes(20_000)) for n in range(10, 40)]
    gzipped = [gzip.compress(record, mtime=0) for record in raw]
    files = {
        "a.warc": raw,
        "in depth/b.warc.gz": gzipped,
        "c.warc": raw[:1],
        "d.warc": raw,
    }
    damaged = {
        "a.warc": [*raw, b"junk"],
        "in depth/b.warc.gz": gzipped[:-1],
        "d.warc": raw,
    }
    damaged["a.warc"][3] = raw[3][:99] + bytes([raw[3][99] ^ 1]) + raw[3][100:]
    damaged["a.warc"][20] = b"X" + raw[20][1:]
    damaged["in depth/b.warc.gz"][7] = gzipped[7][:500] + bytes(9) + gzipped[7][509:]
    trusted_dir = save(tmp_path / "trusted", files)
    replicas = {
        "bad": save(tmp_path / "bad", damaged),
        "good": save(tmp_path / "good", files),
    }
    findings_df = audit_replicas(spark, trusted_dir, replicas)

    def make_finding(name, index, status):
        record_id = f"<urn:x:{10 + index}>" if index < 30 else None
        return "bad", name, sum(map(len, files[name][:index])), status, record_id

    expected = [
        make_finding("a.warc", 3, "altered"),
        make_finding("a.warc", 20, "corrupt"),
        make_finding("c.warc", 0, "missing"),
    ]
    expected += [
        make_finding("in depth/b.warc.gz", 7, "corrupt"),
        make_finding("in depth/b.warc.gz", 29, "missing"),
    ]
    expected += [make_finding("a.warc", 30, "unexpected")]
    assert_rows(
        findings_df.select("replica", "file", "offset", "status", "record_id"), expected
    )


def test_locate_damage_skips_matching_subtrees(spark, tmp_path):
    records = [make_uncompressed_record(n, bytes(100_000)) for n in range(6)]
    variants = {
        "original": records,
        "swapped": [*records[:4], records[5], records[4]],
        "reversed": records[::-1],
    }
    original, swapped, _ = (
        MerkleTree.build(
            spark,
            save(tmp_path / name, {"a.warc": contents}),
            f"{tmp_path}/{name}.tree",
        )
        for name, contents in variants.items()
    )
    # Substitute another tree's record level. Only records under mismatched leaves should be reported.
    hybrid_dir = tmp_path / "grafted"
    shutil.copytree(
        tmp_path / "swapped.tree", hybrid_dir, ignore=shutil.ignore_patterns("5")
    )
    shutil.copytree(tmp_path / "reversed.tree/5", hybrid_dir / "5")
    result_df = locate_damage(original, MerkleTree(spark, str(hybrid_dir))).select(
        "offset"
    )
    assert_rows(result_df, [(n * len(records[0]),) for n in (4, 5)])
    assert original.root() != swapped.root()


def test_empty_replicas(spark, table, tmp_path):
    empty_dir = str(tmp_path / "empty")
    assert write_archive(table(PAGE_SCHEMA), empty_dir, NOON).isEmpty()
    nonempty_dir = save(
        tmp_path / "filled", {"a.warc": [make_uncompressed_record(1, b"")]}
    )
    findings_df = audit_replicas(
        spark, empty_dir, {"same": empty_dir, "filled": nonempty_dir}
    )
    assert_rows(findings_df.select("replica", "status"), [("filled", "unexpected")])
