"""Read and write a corpus as binary files of token ids, sorted by ascending ``doc_id``.

Token ids are replaced by their corpus frequency rank, and ranks are encoded with Stream VByte (Lemire, Kurz and Rupp,
2018): one to four data bytes each, with the lengths of four ranks packed into one control byte in a separate stream.

All numbers are little-endian. A file contains ``MAGIC``, a u32 count and that many u32 ids in rank order, then blocks:

    u32 documents, u32 control bytes, u32 data bytes, i64 doc_ids, u32 token counts, control bytes, data bytes

Each document is padded with rank 0 to a whole number of control bytes. The ``manifest`` Parquet table in the same
folder lists the committed files and excludes orphaned files from failed task attempts.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm import tasks
from tallyhouse.llm.documents import select_texts
from tallyhouse.llm.tasks import Batches, from_binary, lengths_to_offsets, to_binary
from tallyhouse.llm.tokenizing import encoder_for
from tallyhouse.session import materialize
from tallyhouse.sources.files import Folder, ScratchFolder

MAGIC = b"TOKVB001"
_BLOCK_HEADER = struct.Struct("<III")

# Lookup tables by control byte: the byte lengths of its four ranks, and masks that truncate a 32-bit load to each.
_LENGTHS_BY_CONTROL_BYTE = (
    (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
).astype(np.uint8)
_MASKS_BY_CONTROL_BYTE = (
    (1 << 8 * _LENGTHS_BY_CONTROL_BYTE.astype(np.int64)) - 1
).astype("<u4")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the files to a new ``folder`` and return the manifest.

    A null or empty text is encoded as just ``end_id``. Rows with duplicate ids are all written, in ascending order of
    token count. Rows with a null id and extra columns are ignored. One file is written per shuffle partition, and none
    for empty input.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(encoder_for(definition).n_ids, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    target = Folder(spark, folder)
    target.create()

    def tokenize(batches: Batches) -> Batches:
        for batch, ids, offsets in encoder_for(definition).encode(batches, end_id):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary(ids.astype(id_dtype), offsets),
                }
            )

    with ScratchFolder(spark) as scratch:
        tokens_df = tasks.map_batches(
            select_texts(docs), tokenize, "doc_id long, ids binary"
        )
        tokens_df = materialize(tokens_df, scratch.path, compression="zstd")
        rank_to_id = _ids_by_frequency(tokens_df, id_dtype, vocab_size)
        id_to_rank = np.zeros(vocab_size, "<u4")
        id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

        encode_batch = partial(_encode_documents, id_dtype, id_to_rank)
        encoded_df = tasks.map_slices(
            tokens_df,
            encode_batch,
            "doc_id long, n_tokens long, control binary, data binary",
            "ids",
        )
        sorted_df = encoded_df.repartitionByRange("doc_id").sortWithinPartitions(
            *encoded_df.columns
        )
        write_partition = partial(_write_file, target.path, rank_to_id)
        manifest_df = tasks.map_batches(
            sorted_df,
            write_partition,
            "file string, n_docs long, n_tokens long, n_bytes long",
        )
        manifest_df.write.parquet(f"{target.path}/manifest")
    return spark.read.parquet(f"{target.path}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian u32)."""
    folder = Folder(spark, folder).path
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("file"))
    files_df = spark.read.parquet(f"{folder}/manifest").select(
        "file", (cumulative_tokens - F.col("n_tokens")).alias("start")
    )

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(f"{folder}/{entry['file']}", entry["start"])

    repartitioned_df = files_df.repartition(max(files_df.count(), 1))
    return tasks.map_batches(
        repartitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode u32 values as Stream VByte control and data bytes. The number of values must be a multiple of four."""
    length_codes = (
        (ranks > 0xFF).view(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    ).reshape(-1, 4)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    byte_mask = _MASKS_BY_CONTROL_BYTE.take(control, axis=0).view(np.uint8).ravel() > 0
    return control, ranks.view(np.uint8).compress(byte_mask)


def decode_ranks(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    lengths = _LENGTHS_BY_CONTROL_BYTE.take(control, axis=0).ravel()
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    unaligned_words = np.ndarray(len(data), "<u4", padded, strides=(1,))
    return (
        unaligned_words[lengths_to_offsets(lengths)[:-1]]
        & _MASKS_BY_CONTROL_BYTE.take(control, axis=0).ravel()
    )


def _ids_by_frequency(
    tokens_df: DataFrame, narrow: np.dtype, vocab_size: int
) -> np.ndarray:
    """Collect the distinct token ids by descending frequency, then ascending id. Bounded by the vocabulary size."""

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in tasks.slice_batches(batches, "ids"):
            counts += np.bincount(
                from_binary(batch["ids"], narrow)[0], minlength=vocab_size
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "count": counts[seen_ids]})

    counts_df = tasks.map_batches(
        tokens_df.select("ids"), count_tokens, "id long, count long"
    )
    totals = counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return (
        totals.sort_by([("count", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype("<u4")
    )


def _encode_documents(
    narrow: np.dtype, rank_of: np.ndarray, batch: pa.RecordBatch
) -> pa.RecordBatch:
    ids, offsets = from_binary(batch["ids"], narrow)
    n_tokens = np.diff(offsets)
    control, data = encode_ranks(
        np.insert(rank_of.take(ids), np.repeat(offsets[1:], -n_tokens % 4), 0)
    )
    control_offsets = lengths_to_offsets((n_tokens + 3) // 4)
    data_offsets = lengths_to_offsets(
        _LENGTHS_BY_CONTROL_BYTE.sum(axis=1).take(control)
    )[control_offsets]
    streams = {
        "control": to_binary(control, control_offsets),
        "data": to_binary(data, data_offsets),
    }
    return pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": n_tokens, **streams})


def _write_file(folder: str, by_rank: np.ndarray, batches: Batches) -> Batches:
    blocks = tasks.slice_batches(batches, "data")
    if (first_block := next(blocks, None)) is None:
        return
    entry = {"file": tasks.new_file_name(".tokens"), "n_docs": 0, "n_tokens": 0}
    with tasks.create_file(f"{folder}/{entry['file']}") as file:
        file.write(MAGIC + struct.pack("<I", len(by_rank)) + by_rank.tobytes())
        for block in chain([first_block], blocks):
            n_tokens = block["n_tokens"].to_numpy()
            control, data = (
                from_binary(block[stream], np.uint8)[0]
                for stream in ("control", "data")
            )
            file.write(_BLOCK_HEADER.pack(len(block), len(control), len(data)))
            for section in (
                block["doc_id"].to_numpy().astype("<i8"),
                n_tokens.astype("<u4"),
                control,
                data,
            ):
                file.write(section.tobytes())
            entry["n_docs"] += len(block)
            entry["n_tokens"] += int(n_tokens.sum())
        entry["n_bytes"] = file.tell()
    yield pa.RecordBatch.from_pylist([entry])


def _read_file(uri: str, start: int) -> Iterator[pa.RecordBatch]:
    with tasks.open_file(uri) as file:

        def read_array(count: int, dtype: str) -> np.ndarray:
            return np.frombuffer(
                file.read(int(count) * np.dtype(dtype).itemsize), dtype, count
            )

        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        rank_to_id = read_array(read_array(1, "<u4")[0], "<u4")
        while header := file.read(_BLOCK_HEADER.size):
            n_docs, n_control, n_data = _BLOCK_HEADER.unpack(header)
            doc_ids, n_tokens = read_array(n_docs, "<i8"), read_array(
                n_docs, "<u4"
            ).astype(np.int64)
            ranks = decode_ranks(read_array(n_control, "u1"), read_array(n_data, "u1"))
            padding, offsets = -n_tokens % 4, lengths_to_offsets(n_tokens)
            padding_indices = np.repeat(offsets[1:], padding) + np.arange(padding.sum())
            ids = to_binary(rank_to_id.take(np.delete(ranks, padding_indices)), offsets)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": n_tokens,
                    "ids": ids,
                }
            )
            start += offsets[-1]
