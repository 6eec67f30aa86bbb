"""Detect schema drift in source files, which the loader itself silently tolerates.

Headers are extracted from the uploads in one scan that emits a single line per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS
from tallyhouse.functions.records import alias_columns
from tallyhouse.session import materialize
from tallyhouse.sources.csv_files import (
    RECORD_END_PATTERN,
    COMPLETE_RECORD_PATTERN,
    parse_fields,
)
from tallyhouse.sources.files import ScratchFolder
from tallyhouse.sources.landing import UPLOAD_KEY, aggregate_by_upload


def detect_header_drift(uploads: DataFrame) -> DataFrame:
    """For each file that lands, return columns only in its header ('unexpected') or only in its raw table ('missing').

    If a file has no readable header, every column is reported as missing.
    """
    expected = F.coalesce(
        *(
            F.when(F.col("entity") == feed.entity, F.lit(feed.source_columns))
            for feed in FEEDS
        )
    )
    actual = F.coalesce(
        parse_fields(F.lower(F.regexp_replace("header", r"^\uFEFF", ""))), F.array()
    )

    def diff_columns(left: Column, right: Column, drift_type: str) -> Column:
        columns = F.array_except(left, right)
        return F.transform(
            columns,
            lambda column: F.struct(
                *alias_columns(column_name=column, drift=F.lit(drift_type))
            ),
        )

    differences = F.concat(
        diff_columns(actual, expected, "unexpected"),
        diff_columns(expected, actual, "missing"),
    )
    with ScratchFolder(uploads.sparkSession) as scratch:
        return materialize(
            _extract_headers(uploads, scratch.path).select(
                "entity", "landed_path", F.inline(differences)
            )
        )


def _extract_headers(uploads: DataFrame, work_dir: str) -> DataFrame:
    """Return the uploads eligible to land, each with the text of its first record as ``header``."""
    is_empty = F.col("line_text").isin("", "\r")
    first_line = F.min(F.when(~is_empty, F.struct("line_number", "line_text"))).alias(
        "first"
    )
    headers = materialize(
        aggregate_by_upload(uploads, first_line)
        .filter("entity IS NOT NULL AND is_earliest")
        .selectExpr(
            *UPLOAD_KEY,
            "entity",
            "landed_path",
            "first.line_number AS starts_at",
            "first.line_text AS header",
        ),
        work_dir,
    )
    is_incomplete = F.isnotnull("header") & ~F.col("header").rlike(
        COMPLETE_RECORD_PATTERN
    )
    incomplete = headers.filter(is_incomplete).drop("header")
    if incomplete.isEmpty():
        return headers
    assembled = incomplete.join(
        _assemble_multiline_records(uploads, incomplete, work_dir), UPLOAD_KEY, "left"
    )
    return headers.filter(~is_incomplete).unionByName(assembled)


def _assemble_multiline_records(
    uploads: DataFrame, record_starts: DataFrame, work_dir: str
) -> DataFrame:
    """Assemble the records that begin on line ``starts_at`` of an upload and contain quoted line breaks."""
    line_number = F.col("line_number")
    closing_lines = uploads.join(record_starts, UPLOAD_KEY).filter(
        (line_number > F.col("starts_at"))
        & F.col("line_text").rlike(RECORD_END_PATTERN)
    )
    spans = materialize(
        closing_lines.groupBy(*UPLOAD_KEY, "starts_at").agg(
            F.min(line_number).alias("ends_at")
        ),
        work_dir,
    )
    lines = uploads.join(spans, UPLOAD_KEY).filter(
        "line_number BETWEEN starts_at AND ends_at"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct(line_number, "line_text")))
    return lines.groupBy(*UPLOAD_KEY).agg(
        F.array_join(sorted_lines["line_text"], "\n").alias("header")
    )
