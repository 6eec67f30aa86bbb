"""Encode batches of text as token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.tasks import (
    Batches,
    from_binary,
    lengths_to_offsets,
    slice_batches,
    to_binary,
)

_MAX_CACHE_BYTES = 64 << 20
_MAX_CONCURRENT_SLICES = 4
# The tokenizer uses a few hundred bytes of memory per input byte.
_BYTES_PER_CALL = 8192
_SEPARATOR = "\x00"
_SPACING_PROBE = " One two,\n\nthree\t4  5 . it 's\r\n"


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the worker's encoder for a tokenizer JSON string. The encoder and its word cache persist across tasks."""
    return TextEncoder(definition)


class TextEncoder:
    """Encodes text without special tokens. Special token strings in the input are treated as plain text.

    A tokenizer that discards whitespace gives a word the same ids at any position, so each distinct word is encoded
    once and cached. This is several times faster than encoding full texts, which is the fallback for other tokenizers.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids: int = self._tokenizer.get_vocab_size()

        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        self._separator, probe_ids, *probe_word_ids = self._ids(
            [_SEPARATOR, _SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        self._by_word = len(self._separator) == 1 and probe_ids == list(
            chain(*probe_word_ids)
        )

    def encode(
        self, batches: Batches, end_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch slice with its token ids and per-text offsets, appending ``end_id`` to every text."""
        for slices in batched(slice_batches(batches, "text"), _MAX_CONCURRENT_SLICES):
            texts = [batch["text"].cast(pa.string()) for batch in slices]
            full_text_encodings = (
                from_binary(self._packed(chunk.to_pylist()), "<u4") for chunk in texts
            )
            for batch, (ids, offsets) in zip(
                slices,
                self._encode_words(texts) if self._by_word else full_text_encodings,
            ):
                yield batch, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                    len(offsets)
                )
        pa.default_memory_pool().release_unused()

    def _encode_words(
        self, texts: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_lists = [pc.ascii_split_whitespace(chunk) for chunk in texts]
        words = pa.chunked_array(
            [chunk.flatten() for chunk in word_lists]
        ).dictionary_encode()
        ids_by_word = self._look_up(words.chunk(0).dictionary)
        for chunk, dict_encoded in zip(word_lists, words.chunks, strict=True):
            ids, word_offsets = from_binary(
                ids_by_word.take(dict_encoded.indices), "<u4"
            )
            yield ids, word_offsets[
                lengths_to_offsets(chunk.value_lengths().to_numpy())
            ]

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._known["word"], distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        uncached_words = distinct_words.take(miss_indices)
        batches = slice_batches(
            [pa.record_batch({"word": uncached_words})], "word", _BYTES_PER_CALL
        )
        packed_ids = pa.chunked_array(
            [self._packed_words(batch["word"]) for batch in batches], pa.binary()
        )
        new_entries = pa.table({"word": uncached_words, "ids": packed_ids})

        ids = pa.concat_tables(
            [self._known.filter(match_indices.is_valid()), new_entries]
        )["ids"].combine_chunks()
        # Frequent words appear early, so the cache needs no eviction policy.
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries.combine_chunks()])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _packed_words(self, words: pa.Array) -> pa.Array:
        """Encode multiple words in one tokenizer call, using a separator token to mark word boundaries."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids = np.array(self._ids([f" {_SEPARATOR} ".join(word_list)])[0], "<u4")
        separator_indices = np.flatnonzero(ids == self._separator[0])
        if len(separator_indices) != len(words) - 1:
            return self._packed(word_list)
        ends = np.append(separator_indices, len(ids)) - np.arange(len(words))
        return to_binary(np.delete(ids, separator_indices), np.append(0, ends))

    def _packed(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [np.array(ids, "<u4").tobytes() for ids in self._ids(texts)], pa.binary()
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
