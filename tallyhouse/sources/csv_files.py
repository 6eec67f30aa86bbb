"""Read landed CSV files, matching columns by each file's own header.

Spark's CSV source matches columns by position, does not distinguish empty from missing fields, has no record numbers
and accepts unterminated quotes. The files are therefore read as text and parsed according to RFC 4180.

The single task per gzip file only decompresses it. Record boundaries depend on the few lines that are empty or that
open or close a quoted field, so only those are sorted per file. All other work is fully parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize

# RFC 4180 grammar. A continuation line starts inside a quoted field.
_REST_OF_QUOTED = r'[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:"{_REST_OF_QUOTED}|(?!")[^,]*+)'
_REST_OF_RECORD = rf"(?:,{_FIELD})*+\r?\z"
COMPLETE_RECORD_PATTERN = rf"^\uFEFF?+{_FIELD}{_REST_OF_RECORD}"
RECORD_END_PATTERN = rf"^{_REST_OF_QUOTED}{_REST_OF_RECORD}"

_LINE_BLOCK_BITS = 8


def read_records(
    spark: SparkSession, paths: Iterable[str], columns: Sequence[str], work_dir: str
) -> DataFrame:
    """Read gzipped CSV records as string ``columns``, plus their ``file`` URI and 1-based record ``number``.

    Header names match case-insensitively and in any order; for duplicates, the first is used. Unknown columns and
    extra fields are dropped. An empty field is '', and a field missing from the header or record is null. A file that
    cannot be decompressed or parsed fails the job. The decompressed lines are materialized under ``work_dir``.
    """
    # Gzip is not splittable, so the lines of each file get consecutive ids.
    text = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False).text(
        list(paths), lineSep="\n"
    )
    lines = text.selectExpr(
        "_metadata.file_path AS file",
        "monotonically_increasing_id() AS id",
        "value AS line",
    )
    records = _assemble_records(materialize(lines, work_dir))

    record = F.col("record")
    is_well_formed = ~record.contains('"') | record.rlike(COMPLETE_RECORD_PATTERN)
    fields = F.when(is_well_formed, parse_fields(record)).otherwise(
        _raise_malformed_file("text follows a closing quote")
    )
    parsed = records.select("file", "number", fields.alias("fields"))
    header_names = F.transform("fields", lambda name: F.lower(name))
    positions = F.transform(
        F.lit(list(columns)),
        lambda column: F.array_position(header_names, column).cast("int") - 1,
    )
    headers = parsed.filter("number = 0").select("file", positions.alias("places"))
    values = (
        F.get("fields", F.col("places")[index]).alias(column)
        for index, column in enumerate(columns)
    )
    return lookup_join(parsed.filter("number > 0"), headers, "file").select(
        *values, "file", "number"
    )


def parse_fields(record: Column) -> Column:
    """Split a well-formed record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        content = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    record = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    regex_fields = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),")),
        unquote,
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into one row per ``record``, with its ``file`` and ``number``. The header is number 0."""
    lines = lines.withColumn("stretch", F.shiftright("id", _LINE_BLOCK_BITS))
    numbered = (
        lines.join(_find_record_boundaries(lines), ["file", "stretch"], "left")
        .withColumn(
            "mark", F.expr("element_at(filter(marks, mark -> mark.id <= id), -1)")
        )
        .selectExpr(
            "file",
            "id",
            "line",
            "mark.number + if(mark.ends_open, 0, id - mark.id) AS number",
            "mark.ends_open OR (id = mark.id AND mark.begins_open) AS is_part",
        )
    )
    single_line = numbered.filter(~F.col("is_part") & ~_is_empty_line()).select(
        "file", "number", F.col("line").alias("record")
    )
    multiline_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("id", "line")))["line"], "\n"
    )
    return single_line.unionByName(
        numbered.filter("is_part")
        .groupBy("file", "number")
        .agg(multiline_text.alias("record"))
    )


def _find_record_boundaries(lines: DataFrame) -> DataFrame:
    """Return the marker lines of each line block (``stretch``), with their record number and quote state.

    Markers are the lines that are empty or can open or close a quoted field, plus the block's first regular line.
    A regular line is a complete record if it starts outside quotes, and otherwise continues the quoted field.
    """
    has_quote = F.col("line").contains('"')
    line_flags = {
        "opens": has_quote & ~F.col("line").rlike(COMPLETE_RECORD_PATTERN),
        "closes": has_quote & F.col("line").rlike(RECORD_END_PATTERN),
        "is_empty": _is_empty_line(),
    }
    flagged_line_id = F.expr("if(opens OR closes OR is_empty, id, NULL)")
    markers = (
        lines.withColumns(line_flags)
        .groupBy("file", "stretch", *line_flags, flagged_line_id)
        .agg(F.min("id").alias("id"))
    )

    # A line that can both open and close a quote toggles the state. A line that can do only one sets it.
    file_window = Window.partitionBy("file").orderBy("id")
    is_toggled = F.count_if(F.col("opens") & F.col("closes")).over(file_window) % 2 == 1
    base_state = F.last(
        F.expr("if(opens <> closes, opens <> is_swapped, NULL)"), ignorenulls=True
    ).over(file_window)
    regular_lines_before = F.coalesce(
        F.col("id") - F.lag("id").over(file_window) - 1, F.lit(0)
    )
    records_started = F.expr("if(begins_open, 0, usual_before + if(is_empty, 0, 1))")
    is_unterminated = F.col("ends_open") & F.lead("id").over(file_window).isNull()
    record_number = F.when(
        is_unterminated, _raise_malformed_file("a quote is never closed")
    ).otherwise(F.sum(records_started).over(file_window) - 1)
    return (
        markers.withColumns(
            {"is_swapped": is_toggled, "usual_before": regular_lines_before}
        )
        .withColumn(
            "ends_open", F.coalesce(base_state, F.lit(False)) != F.col("is_swapped")
        )
        .withColumn("begins_open", F.lag("ends_open", default=False).over(file_window))
        .withColumn("number", record_number)
        .groupBy("file", "stretch")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("id", "number", "begins_open", "ends_open"))
            ).alias("marks")
        )
    )


def _is_empty_line() -> Column:
    return F.col("line").isin("", "\r")


def _raise_malformed_file(reason: str) -> Column:
    return F.raise_error(F.concat("file", F.lit(f": {reason}")))
