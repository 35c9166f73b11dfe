"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. See the operators' docstrings for how they handle nulls, blank and very long
texts, ties and duplicate rows. Empty input produces empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT_FOLDER
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tallymill.llm.corpus import read_corpus
from tallymill.llm.mixing import cyclic_weights, plan_mix
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.passages import remove_repeated_passages
from tallymill.llm.repetition import drop_repetitive
from tallymill.llm.tokenising import BytePairTokenizer
from tallymill.plans.lineage import working_space
from tallymill.session import build_session
from tallymill.sinks.files import write_parquet
from tallymill.sources.files import list_files
from tallymill.sources.tables import table_path
from tallymill.storage.folders import (
    has_success_marker,
    write_success_marker,
    read_text_file,
    validate_overwrite_target,
    write_text_file,
)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short (including null or blank text) or too repetitive."""
    return drop_repetitive(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of at least 100 bytes and drop any documents left empty."""
    return remove_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match the cyclic source weights 5, 2, 1, 5, ...

    Rows are returned in schedule order, so every output file has the same weights. Null is treated as a
    separate source, and documents with no words are dropped.
    """
    return plan_mix(docs, cyclic_weights()).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the token count ``n_tokens``. Null text yields no tokens."""
    return BytePairTokenizer(spark).encode(docs).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is materialised as Parquet in the shared folder and read back by the next, so executor
    loss only requires recomputing the current stage. Each checkpoint is released once the next is written.
    """
    docs = read_corpus(spark, sf_dir)
    previous_checkpoint = None
    for _, stage in STAGES:
        with working_space(spark) as materialise:
            checkpoint = materialise(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.release()
        docs = checkpoint.frame
        previous_checkpoint = checkpoint
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[str, int]:
    """Like ``run``, but save each stage's output under ``folder`` by stage name and return the row counts.

    An interrupted run resumes after the last completed stage when restarted.
    """
    _check_input_fingerprint(spark, folder, table_path(data_dir, "documents"))
    docs = read_corpus(spark, data_dir)
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        if not has_success_marker(spark, path):
            with working_space(spark):
                write_parquet(stage(spark, docs, data_dir), path)
            write_success_marker(spark, path)
        docs = spark.read.parquet(path)
        row_counts[name] = docs.count()
    return row_counts


def _check_input_fingerprint(spark: SparkSession, folder: str, table: str) -> None:
    """Record or verify a checksum of input file names and sizes so ``folder`` is never reused for different input."""
    checksum = (
        list_files(spark, table)
        .agg(bit_xor(xxhash64("file_name", "length")))
        .first()[0]
    )
    fingerprint_path = f"{folder}/_input"
    if not (stored_checksum := read_text_file(spark, fingerprint_path)):
        validate_overwrite_target(spark, folder)
        write_text_file(spark, fingerprint_path, str(checksum))
    elif stored_checksum != str(checksum):
        raise FileExistsError(
            f"{folder} holds the results of other documents; name a new folder."
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents.parquet into a tokenised training mix."
    )
    parser.add_argument("data_dir")
    parser.add_argument(
        "output_folder",
        help="gets a subfolder per stage; the tokens are in bpe_encoding",
    )
    given = parser.parse_args()
    print(
        json.dumps(
            run_with_checkpoints(
                build_session("corpus pipeline"), given.data_dir, given.output_folder
            )
        )
    )
