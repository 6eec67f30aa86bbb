"""The landing folder, which stores every delivered file compressed, in one subfolder per entity.

Files are never overwritten, so landing is idempotent and a correction must be delivered under a new name.

Uploads are passed as a DataFrame of lines: ``file_name``, ``uploaded_at``, ``line_number`` and ``line_text``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS
from tallyhouse.functions.records import format_sql_template
from tallyhouse.parallel import parallel_map
from tallyhouse.session import materialize
from tallyhouse.sources.files import Folder, ScratchFolder

UPLOAD_SCHEMA = (
    "file_name string, uploaded_at timestamp, line_number bigint, line_text string"
)
UPLOAD_KEY = ["file_name", "uploaded_at"]

# File systems limit names to 255 bytes. Leave room for the longer name of the checksum file.
_MAX_FILE_NAME_LENGTH = 240
# An empty gzip member, as specified by RFC 1952. Its last byte is zero.
_EMPTY_GZIP_MEMBER = bytes.fromhex("1f8b 08 00 00000000 00 ff 0300 00000000 00000000")


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The uploads that a folder keeps as the table ``delivery_lines.parquet``."""
    return spark.read.schema(UPLOAD_SCHEMA).parquet(f"{folder}/delivery_lines.parquet")


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files in ``folder`` as uploads, using each file's modification time as ``uploaded_at``.

    A large file is read in several splits, so its lines are ordered by split and then by position in the split.
    """
    return spark.read.text(folder, lineSep="\n", pathGlobFilter="*.csv").select(
        decoded(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "line_number"
        ),
        F.col("value").alias("line_text"),
    )


def aggregate_by_upload(uploads: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate lines to one row per upload, adding ``entity``, ``landed_path`` and ``is_earliest``.

    The entity is derived from the file name pattern ``<entity>_<anything>.csv``, and is null if no feed matches.
    """
    name = F.col("file_name")
    entity_matches = (
        F.when(name.startswith(f"{feed.entity}_") & name.endswith(".csv"), feed.entity)
        for feed in FEEDS
    )
    is_earliest = F.col("uploaded_at") == F.min("uploaded_at").over(
        Window.partitionBy(name)
    )
    return (
        uploads.groupBy(*UPLOAD_KEY)
        .agg(*aggregates)
        .withColumns(
            {"entity": F.coalesce(*entity_matches), "is_earliest": is_earliest}
        )
        .withColumn("landed_path", format_sql_template("{entity}/{file_name}.gz"))
    )


def decoded(name: Column) -> Column:
    """Decode a percent-encoded name, returning it unchanged if the encoding is invalid."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


class LandingFolder:
    """Stores and lists the landed files under a root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def files(self, entity: str | None = None) -> DataFrame:
        """List the landed files of one or all entities without opening them. See ``described`` for the columns."""
        folder = self.folder / entity if entity else self.folder
        folder.create()
        reader = self.spark.read.format("binaryFile").options(recursiveFileLookup=True)
        return self.described(reader.load(folder.path))

    def described(self, files: DataFrame) -> DataFrame:
        """Return each landed file's full ``path`` and its ``landed_path``, which is ``<entity>/<file_name>.gz``."""
        paths = files.select(
            "path", self.landed_path(F.col("path")).alias("landed_path")
        )
        return paths.filter(F.col("landed_path").endswith(".csv.gz"))

    @staticmethod
    def landed_path(path: Column) -> Column:
        return decoded(
            F.substring_index(F.replace(path, F.lit("/+"), F.lit("")), "/", -2)
        )

    def land(self, uploads: DataFrame) -> DataFrame:
        """Land the earliest upload of each new file name and return the outcome of every upload.

        The outcome is 'landed', 'skipped' if the name is already in use, or 'ignored' if it matches no entity. Files
        are written to a scratch folder and then renamed into place, so a loader never sees a partial file.
        """
        for feed in FEEDS:
            (self.folder / feed.entity).create()
        outcomes = materialize(self._receipt(uploads))
        landed = outcomes.filter("outcome = 'landed'").withColumn(
            "upload", F.md5("landed_path")
        )
        target_paths = dict(landed.select("upload", _build_storage_path()).collect())

        with ScratchFolder(self.spark, self.folder.path) as scratch:
            staged_paths = _write_compressed(
                uploads.join(landed.select(*UPLOAD_KEY, "upload"), UPLOAD_KEY), scratch
            )
            parallel_map(
                self.spark,
                lambda upload: self.folder.take_in(
                    staged_paths[upload], target_paths[upload]
                ),
                target_paths,
            )
        return outcomes

    def _receipt(self, uploads: DataFrame) -> DataFrame:
        is_skipped = F.isnotnull("path") | ~F.col("is_earliest")
        outcome = (
            F.when(F.isnull("entity"), "ignored")
            .when(is_skipped, "skipped")
            .otherwise("landed")
        )
        return (
            aggregate_by_upload(uploads, F.count("*").alias("line_count"))
            .join(self.files(), "landed_path", "left")
            .select(
                *UPLOAD_KEY,
                "entity",
                "landed_path",
                outcome.alias("outcome"),
                "line_count",
            )
        )


def _build_storage_path() -> Column:
    """Build an upload's storage path, percent-encoding the user-supplied name to prevent path traversal.

    Ordinary names are unchanged. An encoded name that is too long for the file system is split into nested path
    segments, each continuation prefixed with a plus sign. The ``.gz`` extension is never split, since Spark uses it
    to select the codec.
    """
    encoded = F.expr("replace(replace(url_encode(file_name), '+', '%20'), '*', '%2A')")
    return F.format_string(
        "%s/%s.gz",
        "entity",
        F.regexp_replace(encoded, f"(.{{{_MAX_FILE_NAME_LENGTH}}})(?=.)", "$1/+"),
    )


def _write_compressed(lines: DataFrame, scratch: Folder) -> dict[str, str]:
    """Write one gzip file per ``upload``. Line ranges are compressed in parallel and concatenated as gzip members."""
    sorted_lines = lines.repartitionByRange(
        "upload", "line_number"
    ).sortWithinPartitions("upload", "line_number")
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "lineSep": "\n",
    }
    part_files = _write_by_upload(
        sorted_lines.select("upload", "line_text"), scratch / "parts", options
    )
    if paths_to_merge := [
        path for paths in part_files.values() if len(paths) > 1 for path in paths
    ]:
        part_files |= _write_by_upload(
            _read_gzip_members(lines.sparkSession, paths_to_merge),
            scratch / "joined",
            {"lineSep": "\0"},
        )
    return {upload: path for upload, (path,) in part_files.items()}


def _read_gzip_members(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read gzip part files as raw bytes, sorted by upload and path.

    Each row ends with an empty gzip member minus its last byte, which Spark's NUL line separator supplies on write.
    """
    files = spark.read.format("binaryFile").load(list(paths))
    upload = F.regexp_extract("path", r"upload=(\w+)/[^/]+$", 1).alias("upload")
    content = (
        F.concat("content", F.lit(_EMPTY_GZIP_MEMBER[:-1]))
        .cast("string")
        .alias("content")
    )
    members = files.select(upload, "path", content)
    return (
        members.repartition("upload")
        .sortWithinPartitions("upload", "path")
        .drop("path")
    )


def _write_by_upload(
    df: DataFrame, folder: Folder, options: dict[str, str]
) -> dict[str, list[str]]:
    df.write.partitionBy("upload").options(maxRecordsPerFile=0, **options).format(
        "text"
    ).save(folder.path)
    paths_by_upload = defaultdict(list)
    for name in folder.files("upload=*/part-*"):
        paths_by_upload[name.removeprefix("upload=").partition("/")[0]].append(
            f"{folder.path}/{name}"
        )
    return paths_by_upload
