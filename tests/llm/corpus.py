"""Synthetic test corpus and helpers. All credentials, addresses and numbers in these tests are fictitious."""

from __future__ import annotations

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import create_local_df

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": _ID,
            "text": _TEXT,
            "lang": _TEXT,
            "source": _TEXT,
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()}),
    "pages": pa.schema({"page_id": _ID, "url": _TEXT, "html": _TEXT}),
    "embeddings": pa.schema(
        {"vec_id": _ID, "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "kind",
    "start",
    "kept",
    "bits",
    "block",
    "text_hash",
    "edits",
    "copy",
    "ids",
    "spans",
    "a.b c",
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éü"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def generate_substring_text(word: str) -> str:
    return " ".join(
        word[start : start + length]
        for start in range(len(word))
        for length in range(2, 16)
    )


def edge_case_texts() -> list[str | None]:
    passage = generate_text(0, 60)
    long_text = generate_text(2, 40_000)
    return [
        *(
            None,
            None,
            "",
            "",
            " \t\n\x0b\x0c\r",
            "One",
            "one",
            "Two WORDS",
            "ÀB c d\x1ce\x85f \x00 g",
        ),
        *(
            generate_text(1, 80),
            generate_text(1, 80),
            generate_text(1, 80).upper(),
            long_text,
            f"{long_text} more",
            "ab " * 9000,
            "z" * 3000,
            "z" * 70,
        ),
        *(
            f"{generate_text(10 + i, 30)} {passage} {generate_text(20 + i, 30)}"
            for i in range(4)
        ),
        f"é{passage}é",
        f"©{passage}ü",
        "it's <|endoftext|> we'll 😀😀 中文，没有空格。J̌ ΣΑΣ ǅ 12345 é ́",
        "line one\nline one\n\n \n \nline one\r\n#*$%&|<> " + generate_text(3, 30),
        '😀 PassWord : "hunter22" token=token : abcdefgh api_key=12345 apikey\'=123456 paſſword=abcdefg',
        f"AKIA{'Q7' * 8} AKIA{'Q' * 15} x{'0a' * 12}g{'b' * 23} secret={'c0ffee' * 5}",
        "😀 a@b.co@c.de @x.y@z.w a.b+c@mail.example.org. 1.2.3.4.5 256.1.1.1.1 0001.02.3.4 10.0.0.255",
        "4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 1 and +1 (202) 555-0100 or +1 234 or +12345678901",
    ]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_local_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in sorted(
            read_column_by_id(data_dir, "documents", "text").items()
        )
    }


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
