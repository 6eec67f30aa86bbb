"""Build the capture history of every URL in a set of WARC archives with an external merge sort of their index lines.

Each archive's lines are sorted by the task that reads it and stored as a sorted run. All runs are range-partitioned
on the same sampled boundaries, and the run segments in each range are merged with a loser tree. Boundaries include
the date and page id, so a heavily captured URL is spread over several ranges to avoid skew.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.llm import tasks, warc
from tallyhouse.llm.ranking import ranked
from tallyhouse.llm.steps import CheckpointWriter
from tallyhouse.session import create_local_df

_URL_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*)://(?:[^/?#@]*@)?(?P<host>[^/?#]*)(?P<path>[^?#]*)\??(?P<query>[^#]*)"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}
_LINES_PER_PAGE = 4096
_SAMPLES_PER_RANGE = 32


def build_capture_histories(
    spark: SparkSession, folder: str, range_rows: int = 1 << 17
) -> DataFrame:
    """Return one row per record of the archives in ``folder``, with every ``warc.Record`` field except the payload.

    Adds ``url_key``, ``position`` (the 0-based index when sorted by ``url_key``, date and page id) and
    ``capture_number`` (the 1-based index within the ``url_key``). Each task merges up to about ``range_rows`` lines
    at a time. As in any range partitioning, every task receives one boundary key per range.
    """
    n_records = (
        warc.read_manifest(spark, folder).agg(F.sum("n_records")).first()[0] or 0
    )
    with CheckpointWriter(spark, n_records) as checkpoints:
        runs = checkpoints.store(
            warc.map_archives(
                spark,
                folder,
                _build_sorted_runs,
                "run string, page long, lines array<string>",
            )
        )
        boundaries = _sample_range_boundaries(runs, range_rows, checkpoints)
        ranges = (
            _partition_runs_by_range(runs, boundaries)
            .repartition(len(boundaries) + 1, "range")
            .groupBy("range")
        )
        merged_df = checkpoints.result(
            ranges.applyInArrow(
                _merge_range, "range long, place long, number long, line string"
            )
        )

    parsed_df = merged_df.withColumn("parts", F.split("line", " ")).withColumn(
        "url_key", F.col("parts")[0]
    )
    fields = enumerate(DataType.fromDDL(warc.RECORD_SCHEMA), 3)
    capture_offset = F.when(
        F.col("url_key") == F.col("open_key"), F.col("open_count")
    ).otherwise(0)
    return parsed_df.join(_compute_range_carryover(parsed_df), "range").select(
        (F.col("lines_before") + F.col("place")).alias("position"),
        "url_key",
        (capture_offset + F.col("number")).alias("capture_number"),
        *(
            F.col("parts")[index].try_cast(field.dataType).alias(field.name)
            for index, field in fields
        ),
    )


def url_key(url: str) -> str:
    """Canonicalize a URL into a SURT-style sort key, such as ``org,example)/a?x=1&y=2``.

    Ignores case, scheme, user info, a leading ``www``, default ports, trailing slashes, query parameter order and
    the fragment. Input that is not a URL with a host is only lowercased.
    """
    if not (parts := _URL_PATTERN.match(url.lower())):
        return url.lower()
    host = parts["host"].removesuffix(_DEFAULT_PORTS.get(parts["scheme"], ""))
    name, colon, port = re.sub(r"^www\d*\.", "", host).partition(":")
    query = "&".join(sorted(filter(None, parts["query"].split("&"))))
    path = parts["path"].rstrip("/") or "/"
    return f"{','.join(reversed(name.split('.')))}{colon}{port}){path}{query and '?'}{query}"


def merge_sorted_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """K-way merge sorted runs with a loser tree, using one comparison per level per item. Ties go to the earlier run."""
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)

    def next_entry(run: int) -> tuple:
        item = next(iterators[run], None)
        return item is None, item, run

    # Node n has children 2n and 2n + 1 and stores the loser of their comparison. The runs are the leaves.
    winners = [None] * n_runs + [next_entry(run) for run in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run = winners[1] if n_runs else (True, None, 0)
    while not exhausted:
        yield item
        candidate = next_entry(run)
        node = (n_runs + run) // 2
        while node:
            if losers[node] < candidate:
                candidate, losers[node] = losers[node], candidate
            node //= 2
        exhausted, item, run = candidate


def _format_index_line(record: warc.Record) -> str:
    """Format a record as a space-delimited line whose first three fields are the sort key.

    A space sorts before any character a field can contain, so lines sort in key order.
    """
    sort_key = [url_key(record.url), record.date, f"{record.page_id + (1 << 63):016x}"]
    return " ".join(
        [*sort_key, *("-" if value is None else str(value) for value in record[:-1])]
    )


def _build_sorted_runs(records: Iterator[warc.Record]) -> tasks.Batches:
    for file, file_records in groupby(records, lambda record: record.file):
        for page, lines in enumerate(
            batched(sorted(map(_format_index_line, file_records)), _LINES_PER_PAGE)
        ):
            yield pa.record_batch({"run": [file], "page": [page], "lines": [lines]})


def _sample_range_boundaries(
    runs: DataFrame, range_rows: int, checkpoints: CheckpointWriter
) -> list[str]:
    """Pick range boundaries from a key sample sorted in Spark, targeting at least one range per core."""
    keys = runs.select(F.explode("lines").alias("line")).select(
        F.substring_index("line", " ", 3).alias("key")
    )
    range_rows = min(
        range_rows,
        checkpoints.n_rows // runs.sparkSession.sparkContext.defaultParallelism + 1,
    )
    samples_per_range = min(_SAMPLES_PER_RANGE, range_rows)
    sample = ranked(
        keys.filter(F.pmod(F.xxhash64("key"), F.lit(range_rows)) < samples_per_range),
        ["key"],
        checkpoints,
    )
    return sorted(
        row.key
        for row in sample.filter((F.col("rank") + 1) % samples_per_range == 0).collect()
    )


def _partition_runs_by_range(runs: DataFrame, boundaries: list[str]) -> DataFrame:
    def split_pages(batches: tasks.Batches) -> tasks.Batches:
        for batch in batches:
            for run, page, lines in zip(*batch.columns):
                stretches = groupby(
                    lines.as_py(), lambda line: bisect_right(boundaries, line)
                )
                page_key = {"run": run.as_py(), "page": page.as_py()}
                rows = [
                    {"range": range_id, **page_key, "lines": list(segment)}
                    for range_id, segment in stretches
                ]
                yield pa.RecordBatch.from_pylist(rows)

    return tasks.map_batches(
        runs, split_pages, "range long, run string, page long, lines array<string>"
    )


def _merge_range(stretches: pa.Table) -> pa.Table:
    sorted_segments = stretches.sort_by(
        [("run", "ascending"), ("page", "ascending")]
    ).to_pylist()
    by_run = groupby(sorted_segments, lambda segment: segment["run"])
    lines = list(
        merge_sorted_runs(
            [[line for page in pages for line in page["lines"]] for _, pages in by_run]
        )
    )
    histories = groupby(lines, lambda line: line.partition(" ")[0])
    capture_numbers = [
        number for _, history in histories for number, _ in enumerate(history, 1)
    ]
    range_ids = pa.repeat(stretches["range"][0], len(lines))
    return pa.table(
        {
            "range": range_ids,
            "place": range(len(lines)),
            "number": capture_numbers,
            "line": lines,
        }
    )


def _compute_range_carryover(merged_df: DataFrame) -> DataFrame:
    """For each range, return the number of preceding lines, the last preceding URL key and its running capture count."""
    range_ends = merged_df.groupBy("range").agg(
        F.max(F.struct("place", "url_key", "number"))
    )
    carryovers = []
    lines_before = 0
    open_key = None
    open_count = 0
    for range_id, (last_position, last_key, last_count) in sorted(range_ends.collect()):
        carryovers.append((range_id, lines_before, open_key, open_count))
        lines_before += last_position + 1
        open_key, open_count = last_key, last_count + (
            open_count if last_key == open_key else 0
        )
    return create_local_df(
        merged_df.sparkSession,
        carryovers,
        "range long, lines_before long, open_key string, open_count long",
    )
