"""Helpers for reading a documents table and rewriting its text while preserving the other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Join key for spans. The hash distinguishes texts that share a doc_id, so spans are never applied to the wrong text.
TEXT_KEY = ["doc_id", "text_hash"]


def id_and_text_columns() -> list[Column]:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    return docs.filter(F.col("doc_id").isNotNull()).select(*id_and_text_columns())


def select_texts_with_hash(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text_hash", F.xxhash64("text"))


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Return ``select_texts(docs)`` plus a ``row`` struct holding the input row, with non-null text set to empty."""
    row = F.struct("*").withField("text", F.when(F.col("text").isNotNull(), F.lit("")))
    return docs.filter(F.col("doc_id").isNotNull()).select(
        *id_and_text_columns(), row.alias("row")
    )


def unwrap_rows(wrapped_df: DataFrame, changed: Column | None = None) -> DataFrame:
    """Reverse ``wrap_rows`` using the current ``text``. Recompute ``n_chars``, if present, where ``changed`` is true."""
    row = F.col("row").withField(
        "text", F.when(F.col("row.text").isNotNull(), F.col("text"))
    )
    row_schema = wrapped_df.schema["row"].dataType
    if changed is not None and "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(changed, length).otherwise(F.col("row.n_chars"))
        )
    return wrapped_df.select(F.inline(F.array(row)))


def collect_spans_by_document(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a sorted, possibly empty ``spans`` array of (start, end, kind) for each row of ``docs``."""
    spans_by_doc = spans.groupBy(*TEXT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("spans")
    )
    joined_df = (
        select_texts_with_hash(docs).drop("text").join(spans_by_doc, TEXT_KEY, "left")
    )
    return joined_df.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def replace_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace the code points in each span's [``start``, ``end``) range with its ``replacement``.

    Overlapping spans are merged and use the replacement of the earliest span, with ties going to the longest.
    """
    window = Window.partitionBy(*TEXT_KEY).orderBy(
        "start", F.desc("end"), "replacement"
    )
    previous_max_end = F.coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    edit = F.when(
        F.col("start") >= F.col("covered"), F.struct("covered", "start", "replacement")
    )
    edits = (
        spans.withColumn("covered", previous_max_end)
        .groupBy(*TEXT_KEY)
        .agg(
            F.sort_array(F.collect_list(edit)).alias("edits"),
            F.max("end").alias("last_end"),
        )
    )

    def apply_edits(characters: Column) -> Column:
        def build_segment(edit: Column) -> Column:
            unchanged = F.slice(
                characters, edit["covered"] + 1, edit["start"] - edit["covered"]
            )
            return F.concat(F.array_join(unchanged, ""), edit["replacement"])

        return F.concat(
            F.array_join(F.transform("edits", build_segment), ""),
            F.substr("text", F.col("last_end") + 1),
        )

    # Split the text once, because substring() would rescan it from the start for every span.
    rewritten = F.transform(F.array(F.split("text", "")), apply_edits)[0]
    changed = F.col("edits").isNotNull()
    joined_df = (
        wrap_rows(docs)
        .withColumn("text_hash", F.xxhash64("text"))
        .join(edits, TEXT_KEY, "left")
    )
    return unwrap_rows(
        joined_df.withColumn(
            "text", F.when(changed, rewritten).otherwise(F.col("text"))
        ),
        changed,
    )
