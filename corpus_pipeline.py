"""Four-stage pipeline that turns raw documents into a packed layout of training sequences.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet in a
shared directory and read back, so losing an executor never forces an earlier stage to be recomputed.

Every stage processes texts without truncation and returns an empty result for empty input. The first
three preserve their input columns, regardless of the column names.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farfield.functions.frames import collect_aggregates
from farfield.llm.language import (
    calibrate_language_thresholds,
    fit_language_model,
    filter_known_languages,
)
from farfield.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from farfield.llm.queries import packing_layout
from farfield.llm.secret_scan import redact_secrets
from farfield.session import get_job_session
from farfield.sources.scratch import new_folder
from farfield.sources.stored import CommitLog, literal_path
from farfield.sources.tables import read_table, table_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages learned from the labeled documents.

    Texts that are null or contain no letters are dropped. Rows with a null ``lang`` are excluded from
    training but still classified. Texts tied between two languages are kept, as are duplicate rows.
    """
    return filter_known_languages(
        docs, fit_language_model(docs), thresholds=calibrate_language_thresholds(docs)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Texts match if they share at least 80% of their five-word shingles. Texts that are null or have
    no words never match. Fully duplicated rows are reduced to one.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute the character count of the modified texts.

    All rows are kept, including duplicates. Rows without secrets, such as null texts, are unchanged.
    """
    return redact_secrets(docs, length="n_chars")


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence.

    A null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    return packing_layout(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result."""
    *_, layout_df = run_stages(spark, sf_dir, new_folder(spark, "corpus")).values()
    return layout_df


def run_stages(spark: SparkSession, sf_dir: str, work_dir: str) -> dict[str, DataFrame]:
    """Run the stages, checkpointing under the shared ``work_dir``, and return their results by name.

    An interrupted run resumes after its last committed stage. If a ``documents`` file has since been
    added, modified or removed, all stages rerun. Use a new ``work_dir`` after changing a stage.
    """
    commit_log = CommitLog(spark, f"{work_dir}/{_input_fingerprint(spark, sf_dir)}")
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        output_dir = commit_log.find(name)
        if output_dir is None:
            with commit_log.writing(name) as output_dir:
                stage(spark, docs, sf_dir).write.parquet(output_dir)
        docs = results[name] = spark.read.parquet(literal_path(output_dir))
    return results


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of the non-empty ``documents`` files."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    files_df = docs.select(docs.metadataColumn("_metadata").alias("file"))
    files_df = files_df.select(
        "file.file_path", "file.file_size", "file.file_modification_time"
    ).distinct()
    return collect_aggregates(
        files_df, version="hex(coalesce(bit_xor(xxhash64(*)), 0))"
    ).version


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "work", help="shared folder for the results; name it again to resume"
    )
    options = parser.parse_args(argv)
    for name, df in run_stages(
        get_job_session("corpus pipeline"), options.data, options.work
    ).items():
        print(f"{name}: {df.count()} rows in {df.inputFiles()[0].rpartition('/')[0]}")


if __name__ == "__main__":
    main()
