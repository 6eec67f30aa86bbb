"""Single-process reference implementations of the operators, written for clarity rather than speed."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import tiktoken
import xxhash
from tokenizers import Tokenizer

from tallyhouse.llm.tokenizing import tokenizer_path

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def crc32(ids: list[int]) -> int:
    return zlib.crc32(pack_token_ids(ids))


@cache
def tokenizer(name: str) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def byte_encoding() -> tiktoken.Encoding:
    lines = Path(tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def format_spans(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def quality_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def fingerprint(text: str) -> int:
    words = WORD_PATTERN.findall(re.sub("[A-Z]+", lambda match: match[0].lower(), text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bit_column.count("1") > len(hashes)] for bit_column in zip(*hashes)
        ),
        2,
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    component_ids: dict[int, int] = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in component_ids else [root_id]
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbours = [
                doc_id
                for doc_id in fingerprints
                if doc_id not in component_ids
                and (fingerprints[doc_id] ^ current).bit_count() <= max_distance
            ]
            component_ids |= dict.fromkeys(neighbours, root_id)
            frontier += neighbours
    return component_ids


def remove_duplicate_spans(
    texts: dict[int, str], window: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        substrings, removal_mask = [
            data[i : i + window] for i in range(len(data) - window + 1)
        ], bytearray(len(data))
        for i, substring in enumerate(substrings):
            if substring in seen:
                removal_mask[i : i + window] = b"x" * window
        seen.update(substrings)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def best_fit_count(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in free_space if space >= length]:
            free_space[free_space.index(min(candidates))] -= length
        else:
            free_space.append(capacity - length)
    return len(free_space)


def nearest_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    def inner_product(other: list[float]) -> float:
        total = 0.0
        for x, y in zip(vectors[query_id], other):
            total += x * y
        return total

    scored = [
        (vec_id, inner_product(vector))
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    ]
    return sorted(scored, key=lambda hit: (-hit[1], hit[0]))[:k]


def count_sequences(pieces: list, capacity: int) -> int:
    """Return the number of packed sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths: Counter = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)
