"""Lossless byte-level BPE encoding and decoding with ``tiktoken`` and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import tasks
from tallyhouse.llm.documents import select_texts

# GPT-2 pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that no match or lookahead crosses: the start of whitespace, and punctuation that follows a word.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[\t-\r ])|(?<=[^\W_])(?=[!-/:-@\[-`{-~、。，])")


def encode(
    docs: DataFrame, rank_file: str, decoded: bool = False, chunk_chars: int = 1 << 15
) -> DataFrame:
    """Tokenize each document into ``doc_id`` and token ``ids``. If ``decoded`` is set, also return the decoded bytes.

    No special tokens are used. Null or empty text yields no tokens, and duplicate document ids are not deduplicated.
    Long texts are encoded in chunks of about ``chunk_chars``, which does not affect the result. Rows with a null
    ``doc_id`` and extra columns are ignored. Empty input returns no rows.
    """
    rank_lines = Path(rank_file).read_bytes()

    def encode_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = _get_codec(rank_lines)
        token_arrays = [
            codec.encode(text, chunk_chars) for text in batch["text"].to_pylist()
        ]
        offsets = tasks.lengths_to_offsets([len(tokens) for tokens in token_arrays])
        ids = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.concatenate(token_arrays).view(np.int32)
        )
        columns = {"doc_id": batch["doc_id"], "ids": ids}
        return pa.record_batch(
            columns | {"decoded": codec.decode(ids)} if decoded else columns
        )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if decoded else "")
    return tasks.map_slices(select_texts(docs), encode_slice, schema)


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and the raw ``decoded`` bytes.

    The bytes may start or end in the middle of a character. Null arrays and null token ids produce no bytes. A token
    id missing from the rank file raises an error.
    """
    rank_lines = Path(rank_file).read_bytes()

    def decode_batches(batches: tasks.Batches) -> tasks.Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": _get_codec(rank_lines).decode(batch["ids"]),
                }
            )

    ids = F.coalesce(F.array_compact(F.col("ids").cast("array<int>")), F.array()).alias(
        "ids"
    )
    valid_df = tokens.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), ids
    )
    return tasks.map_batches(valid_df, decode_batches, "doc_id long, decoded binary")


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split at the first safe boundary after every ``chunk_chars`` characters. Always yields at least one chunk."""
    start = 0
    while len(text) - start > chunk_chars and (
        boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._splitting = self._encoding(SPLIT_PATTERN)

    def encode(self, text: str, chunk_chars: int) -> np.ndarray:
        token_arrays = []
        for chunk in split_at_safe_boundaries(text, chunk_chars):
            if len(chunk) <= 2 * chunk_chars:
                token_arrays.append(
                    self._splitting.encode_to_numpy(chunk, disallowed_special=())
                )
            else:
                # tiktoken's regex engine overflows its stack on a very long match, so pre-tokenize this chunk here.
                matches = regex.findall(SPLIT_PATTERN, chunk)
                token_arrays += [
                    self._unsplit.encode_to_numpy(match, disallowed_special=())
                    for match in matches
                ]
        return np.concatenate(token_arrays)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        values = ids.values.to_numpy()
        token_lists = (
            values[start:end].tolist()
            for start, end in pairwise(ids.offsets.to_pylist())
        )
        return pa.array(
            [self._splitting.decode_bytes(tokens) for tokens in token_lists],
            pa.binary(),
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


@lru_cache(maxsize=1)
def _get_codec(rank_lines: bytes) -> _Codec:
    return _Codec(rank_lines)
