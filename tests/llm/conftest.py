from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import SCHEMAS, edge_case_texts, generate_text


def _write(output_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def no_corpus(tmp_path_factory) -> str:
    return _write(tmp_path_factory.mktemp("no-corpus"))


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    """Write unsorted synthetic tables with nulls, ties, negative IDs, and empty, repetitive and very long texts."""
    rng, texts = random.Random(5), edge_case_texts()
    doc_ids = rng.sample(range(-50, 200), len(texts))
    vectors = [[rng.gauss(0, 1) * (1 + i % 5) for _ in range(8)] for i in range(300)]
    vectors[100:160] = [vectors[100]] * 60
    vectors[18:23] = [
        None,
        [math.nan] * 8,
        [0.0] * 8,
        [1.0] * 7 + [None],
        [math.inf] + [1.0] * 7,
    ]
    pages = [*texts, "x" * 99, "x" * 99, "é" * 50, "é" * 50, generate_text(1, 80)]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: x",
        "HTTPS://www.Example.org:443/é/",
        "mailto:someone",
    ]
    return _write(
        tmp_path_factory.mktemp("awkward-corpus"),
        documents=[
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in zip(doc_ids, texts)
        ],
        labels=[(doc_id, rng.choice([1, None]), None) for doc_id in doc_ids],
        pages=[(90 - i, rng.choice(urls), html) for i, html in enumerate(pages)],
        embeddings=[(i - 40, vector, None) for i, vector in enumerate(vectors)],
    )
