"""Jobs that run each corpus operator with production settings on a data directory and return verifiable digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    byte_bpe,
    packing,
    privacy,
    quality,
    secret_scan,
    simhash,
    suffix_dedup,
    token_files,
    warc,
)
from tallyhouse.llm.capture_index import build_capture_histories
from tallyhouse.llm.documents import collect_spans_by_document
from tallyhouse.llm.neighbours import VectorIndex
from tallyhouse.llm.tokenizing import tokenizer_path
from tallyhouse.session import new_work_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_REPEAT_BYTES = 50

# DuckDB reference query for the first five columns of ``archived_pages``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id) AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(original = page_id, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM originals
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives and return their records from the merged capture index."""
    output_dir = new_work_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return build_capture_histories(spark, output_dir).select(
        *record_columns, "position", "url_key", "capture_number"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document."""
    docs = read_table(spark, data_dir, "documents")
    findings = collect_spans_by_document(docs, secret_scan.find_secrets(docs))
    return _summarize_spans(
        findings, list(secret_scan.PATTERNS), order=("start", "kind")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files and read back each document's offset, token count and checksum."""
    output_dir = new_work_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    tokens = token_files.read_token_files(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding id, with probes tuned to a measured recall of 0.96."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(vectors)
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return index.search(
        queries, k=20, probes=index.probes_for(queries, k=20, recall=0.96)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing.pack(
        build_token_pieces(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def build_token_pieces(docs: DataFrame) -> DataFrame:
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path(WORD_TOKENIZER), end_id=0, capacity=SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data (PII) in each document, along with the terms that reveal it."""
    docs = read_table(spark, data_dir, "documents")
    findings = collect_spans_by_document(docs, privacy.find_personal_data(docs))
    return _summarize_spans(findings, privacy.SPAN_KINDS, order=("kind", "start"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and a keep flag, using a classifier trained on the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.assess_quality(docs, model).select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "probability"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    tokens = byte_bpe.encode(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(BYTE_RANKS),
        decoded=True,
    )
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a digest of the deduplicated text."""
    deduped_df = suffix_dedup.remove_repeats(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def _summarize_spans(
    findings: DataFrame, kinds: Sequence[str], order: tuple[str, str]
) -> DataFrame:
    """Return counts and a digest of the fixed-pattern spans (every kind but the last), plus all spans as a string."""

    def serialize_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            sort_keys = {
                "start": span["start"],
                "kind": F.array_position(F.lit(list(kinds)), span["kind"]),
            }
            text = F.concat_ws(":", span["kind"], span["start"], span["end"])
            return F.struct(
                *(sort_keys[key].alias(key) for key in order), text.alias("text")
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct))["text"], ","
        )

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds[:-1]
        ),
        F.sha2(serialize_spans(filter_by_kind(*kinds[:-1])), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
