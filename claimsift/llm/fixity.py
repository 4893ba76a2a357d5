"""Fixity checks for web archive replicas using Merkle trees.

Each replica is read once and its digests are stored as a tree. Records are grouped, in order, by
the ``leaf`` byte range in which they start, leaves by a wider ``span``, spans by file, and files,
by name hash, into 4,096 branches under the root. Ranges have fixed offsets, so corruption in one
doesn't affect the others' digests. An audit compares two roots and joins only the children of
mismatched nodes. A stored tree also serves as the manifest for later audits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsift import storage
from claimsift.llm.warc import scan_records
from claimsift.operators.reshape import union_labelled
from claimsift.scratch import new_scratch_path, materialise
from claimsift.session import create_empty_df, run_concurrently

LEAF_BYTES = 128 << 10
SPAN_BYTES = 16 << 20
BRANCHES = 4096

# A node at depth d is keyed by the first d of these columns.
_ADDRESS = ["branch", "file", "span", "leaf", "offset"]
_FINDING_COLUMNS = (
    "file string, offset bigint, length bigint, status string, record_id string, url string,"
    " expected_digest string, found_digest string"
)


class MerkleTree:
    """A Merkle tree stored in ``folder`` as one Parquet table per level."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self._folder = spark, folder

    @classmethod
    def build(cls, spark: SparkSession, replica_path: str, folder: str) -> MerkleTree:
        """Hash all archive bytes under ``replica_path`` and write the tree to a new ``folder``."""
        nodes = scan_records(spark, replica_path).withColumns(
            {
                "branch": F.crc32("file") % BRANCHES,
                "span": F.expr(f"offset div {SPAN_BYTES}"),
                "leaf": F.expr(f"offset div {LEAF_BYTES}"),
            }
        )
        for depth in range(len(_ADDRESS), 0, -1):
            *parent_keys, child_key = _ADDRESS[:depth]
            children = F.to_json(
                F.sort_array(F.collect_list(F.struct(child_key, "digest")))
            )
            level = materialise(nodes, storage.child(folder, str(depth)))
            nodes = level.groupBy(*parent_keys).agg(
                F.sha2(children, 256).alias("digest")
            )
        materialise(nodes, storage.child(folder, "0"))
        return cls(spark, folder)

    def level(self, depth: int) -> DataFrame:
        """Read the nodes at ``depth``, with their key columns and ``digest``."""
        return self.spark.read.parquet(storage.child(self._folder, str(depth)))

    def root(self) -> str:
        """Return the root digest, which is independent of the replica's location."""
        return self.level(0).first()["digest"]


def locate_damage(trusted: MerkleTree, audited: MerkleTree) -> DataFrame:
    """Return one row for each ``file`` and ``offset`` at which the two replicas differ.

    The ``status`` is ``corrupt`` if the bytes no longer form a record, ``altered`` if a different
    record replaces the expected one, ``missing`` if no record starts there, and ``unexpected`` if
    the trusted replica has no record there. Records shifted by an insertion or deletion appear as
    both missing and unexpected, with matching ``record_id`` and digests. Identical replicas,
    including empty ones, yield no rows. A zero-byte file is treated as absent.
    """
    if trusted.root() == audited.root():
        return create_empty_df(trusted.spark, StructType.fromDDL(_FINDING_COLUMNS))
    scratch_path = new_scratch_path(trusted.spark, "descent")
    mismatches = _diff_level(trusted.level(1), audited.level(1), 1)
    # Push down the branch ids (at most 4,096) so the scans skip row groups of intact files.
    branch_filter = F.col("branch").isin(
        [row[0] for row in mismatches.select("branch").collect()]
    )
    for depth in range(2, len(_ADDRESS) + 1):
        parent_keys = _ADDRESS[: depth - 1]
        mismatched_parents = materialise(
            mismatches.select(*parent_keys), storage.child(scratch_path, str(depth))
        )
        expected, found = (
            tree.level(depth)
            .filter(branch_filter)
            .join(mismatched_parents, parent_keys, "left_semi")
            for tree in (trusted, audited)
        )
        mismatches = _diff_level(expected, found, depth)
    status = (
        F.when(F.isnull("expected"), "unexpected")
        .when(F.isnull("found"), "missing")
        .when(F.col("found.readable"), "altered")
        .otherwise("corrupt")
    )
    coalesced_cols = {
        name: F.coalesce(f"expected.{name}", f"found.{name}")
        for name in ("length", "record_id", "url")
    }
    digest_cols = {
        f"{side}_digest": F.col(f"{side}.digest") for side in ("expected", "found")
    }
    findings = mismatches.withColumns({"status": status} | coalesced_cols | digest_cols)
    return findings.select(*StructType.fromDDL(_FINDING_COLUMNS).names)


def _diff_level(expected: DataFrame, found: DataFrame, depth: int) -> DataFrame:
    join_keys = _ADDRESS[:depth]
    joined = expected.select(*join_keys, F.struct("*").alias("expected")).join(
        found.select(*join_keys, F.struct("*").alias("found")), join_keys, "full"
    )
    return joined.filter(~F.col("expected.digest").eqNullSafe(F.col("found.digest")))


def audit_replicas(
    spark: SparkSession, trusted_path: str, replicas: Mapping[str, str]
) -> DataFrame:
    """Run ``locate_damage`` on each replica and union the results.

    ``replicas`` maps names to folders. The first output column, ``replica``, holds the name.
    """
    build_jobs = (
        lambda folder=folder: MerkleTree.build(
            spark, folder, new_scratch_path(spark, "merkle")
        )
        for folder in (trusted_path, *replicas.values())
    )
    trusted_tree, *trees = run_concurrently(spark, *build_jobs)
    findings = {
        name: locate_damage(trusted_tree, tree) for name, tree in zip(replicas, trees)
    }
    return union_labelled(findings, "replica")
