"""Select rows of Parquet files by position, so that only the filter columns have to be shuffled."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import create_local_df, materialize

POSITION = "_position"

# A position has the file index in its high bits and the row index in its low bits. The bitmap groups positions into
# blocks of sixteen 64-bit words.
_ROW_BITS, _BLOCK_BITS, _WORD_BITS = 36, 10, 6
_WORDS_PER_BLOCK = 1 << (_BLOCK_BITS - _WORD_BITS)
# About 100 MB, covering up to half a billion rows. Above this limit, Spark chooses the join strategy.
_MAX_BROADCAST_BLOCKS = 500_000


class RowPositionIndex:
    """Assigns a unique position to each row in a set of files. File names must be unique."""

    def __init__(self, spark: SparkSession, paths: Iterable[str]):
        self.paths = sorted(paths)
        file_offsets = [
            (path.rpartition("/")[2], file_index << _ROW_BITS)
            for file_index, path in enumerate(self.paths)
        ]
        self._starts = F.broadcast(
            create_local_df(spark, file_offsets, "_file string, _start bigint")
        )

    def added_to(self, scan_df: DataFrame) -> DataFrame:
        """Add the ``POSITION`` column to a scan of the indexed files."""
        with_metadata_df = scan_df.selectExpr(
            "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
        )
        return with_metadata_df.join(self._starts, "_file").select(
            *scan_df.columns, F.expr("_start + _row").alias(POSITION)
        )


class RowBitmap:
    """Bitmap of rows whose ``POSITION`` occurs an odd number of times in ``positions_df``, stored under ``folder``."""

    def __init__(
        self, row_index: RowPositionIndex, positions_df: DataFrame, folder: str
    ):
        word_index = f"shiftright({POSITION}, {_WORD_BITS}) % {_WORDS_PER_BLOCK}"
        bit_mask = f"shiftleft(1L, int({POSITION} % 64))"
        word_exprs = ", ".join(
            f"bit_xor(if({word_index} = {i}, {bit_mask}, 0L))"
            for i in range(_WORDS_PER_BLOCK)
        )
        blocks_df = (
            positions_df.filter(F.isnotnull(POSITION))
            .groupBy(_block())
            .agg(F.expr(f"array({word_exprs}) AS _words"))
        )
        blocks_df = materialize(
            blocks_df.filter("exists(_words, word -> word <> 0)"), folder
        )
        blocks_per_file = dict(
            blocks_df.groupBy(F.shiftright("_block", _ROW_BITS - _BLOCK_BITS))
            .count()
            .collect()
        )

        self.files = {row_index.paths[file_index] for file_index in blocks_per_file}
        self._positions = row_index
        self._blocks = (
            F.broadcast(blocks_df)
            if sum(blocks_per_file.values()) <= _MAX_BROADCAST_BLOCKS
            else blocks_df
        )
        self._is_selected = F.expr(
            f"(ifnull(_words[int({word_index})], 0L) & {bit_mask}) <> 0"
        )

    def split(self, scan_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a scan into its selected and unselected rows."""
        joined_df = (
            self._positions.added_to(scan_df)
            .select("*", _block())
            .join(self._blocks, "_block", "left")
        )
        return joined_df.filter(self._is_selected).select(
            *scan_df.columns
        ), joined_df.filter(~self._is_selected).select(*scan_df.columns)


def _block() -> Column:
    return F.shiftright(POSITION, _BLOCK_BITS).alias("_block")
