"""Filter raw documents by language and quality, then deduplicate, decontaminate and tokenize them.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. ``sf_dir``
contains the ``documents`` and ``labels`` tables used to train the classifiers, and the
``benchmark`` table. Stages require the ``doc_id`` and ``text`` columns and pass all others
through, regardless of name. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.llm import bpe, decontamination, language, quality, queries, simhash
from claimsift.llm.corpus import read_corpus_table
from claimsift.scratch import new_scratch_path, materialise
from claimsift.session import start_session
from claimsift.sources.tables import load_table, replace_table
from claimsift.storage import child, path_exists


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or score below 50% for every trained language."""
    return language.filter_by_language(docs, queries.language_model(spark, sf_dir))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null or blank, or have under 30% of their length in high-quality lines."""
    return quality.filter_by_quality(docs, queries.quality_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id from each group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with 5% or more of their words in benchmark passages. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``token_ids`` and ``n_tokens`` columns. A null text has no tokens."""
    encoded = bpe.encode_texts(docs, bpe.BpeTokenizer.load("word_bpe_49k.json"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("bpe_encoding", encode),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the remaining ones, tokenized.

    Each stage writes a Parquet table named after it under ``output_dir``, which defaults to a
    scratch path in the shared folder. The directory must be new unless ``resume`` is set, which
    continues an interrupted run after its last completed stage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = child(output_dir, name)
        if not resume:
            docs = materialise(stage(spark, docs, sf_dir), path)
        elif path_exists(spark, child(path, "_SUCCESS")):
            docs = spark.read.parquet(path)
        else:
            docs = replace_table(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the Parquet tables")
    parser.add_argument("output", help="a new folder for the result of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="go on with a run that stopped"
    )
    arguments = parser.parse_args()
    run(
        start_session("corpus pipeline"),
        arguments.tables,
        arguments.output,
        arguments.resume,
    )
