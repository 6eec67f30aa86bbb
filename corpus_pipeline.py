"""Pipeline from raw documents to packed training sequences: filter, deduplicate documents and passages, redact, pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its output is written
to Parquet and read back, so no stage is recomputed and no result depends on executor-local state.

Every stage processes texts without truncation, drops rows with a null id, and returns an empty result for empty input.
All but the last pass other columns through, regardless of their names or nulls, and keep ``n_chars`` up to date.
"""

from __future__ import annotations

import argparse
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import packing, quality, queries, secret_scan, simhash, suffix_dedup
from tallyhouse.session import get_session, materialize
from tallyhouse.sources.files import Folder, ScratchFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules or the classifier trained on ``labels``.

    Null and empty texts fail the rules. Duplicate rows are evaluated independently, and the threshold is inclusive.
    """
    return quality.filter_by_quality(
        docs,
        quality.fit_quality_model(docs, queries.read_table(spark, sf_dir, "labels")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash near-duplicate cluster, choosing the smallest id.

    Null and empty texts share a cluster. Ties on id are broken by the text that sorts first.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages from all but the first document containing them, dropping documents left empty.

    Null and empty input texts are unchanged, and rows sharing an id are not deduplicated against each other.
    """
    return suffix_dedup.deduplicate_passages(docs, queries.MIN_REPEAT_BYTES)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All documents are kept, including null, empty and duplicate ones."""
    return secret_scan.redact_secrets(docs, secret_scan.find_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ids a position in a training sequence.

    A null or empty text yields only the end token. Duplicate rows are all packed, and other columns are dropped.
    """
    return packing.pack(queries.build_token_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchFolder(spark) as scratch:
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch.path)
        return materialize(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage's output under ``folder`` and return the outputs by stage name.

    An interrupted run resumes after its last completed stage. The ``<stage>.json`` commit marker points to the output
    and is published only after the write completes, so partial output is never read. Raises ``ValueError`` if
    ``folder`` contains checkpoints for a different input.
    """
    checkpoint_dir = Folder(spark, folder)
    input_path = Folder(spark, sf_dir).path
    results = {}
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not checkpoint_dir.holds(f"{name}.json"):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(
                f"{checkpoint_dir.path}/{attempt_dir}"
            )
            checkpoint_dir.publish(
                f"{name}.json",
                json.dumps({"input": input_path, "result": attempt_dir}).encode(),
            )
        commit_marker = json.loads(checkpoint_dir.read(f"{name}.json"))
        if commit_marker["input"] != input_path:
            raise ValueError(
                f"{checkpoint_dir.path} holds the results for {commit_marker['input']}"
            )
        docs = results[name] = spark.read.parquet(
            f"{checkpoint_dir.path}/{commit_marker['result']}"
        )
    return results


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for the stages' results; name it again to resume a stopped run",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    for name, result_df in run_with_checkpoints(
        get_session(args.master), args.data, args.output
    ).items():
        print(f"{name}: {result_df.count()} rows")


if __name__ == "__main__":
    main()
