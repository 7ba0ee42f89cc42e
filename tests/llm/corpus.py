"""Synthetic documents and shared helpers for the corpus tests. None of the text is real data."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from spate.llm.vocabulary import get_tokenizer_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = [
    "id",
    "variant",
    "row",
    "document",
    "cut",
    "scan",
    "size",
    "queue",
    "shard",
    "lot",
    "repeats",
    "position",
    "form",
    "cuts",
    "ids",
    "packed",
    "message",
    "a.b",
]

_SYLLABLES = "ba de fi go hu ja ke li mo nu pé rä si tö vu".split()
_EDGE_CASE_FRAGMENTS = [
    *"It's we'll I'M don't a.b,c! ?! ... 12 345.6 ÉCOLE e\u0301 \u0301 ΟΔΟΣ İ Яёж ÞßÿŸ× 漢字 🙂".split(
        " "
    ),
    *"\x00 \x1c <|endoftext|> <|startoftext|>".split(" "),
    *[" "] * 8,
    *[
        "  ",
        "\n",
        "\n\n",
        " \n",
        "\t",
        "\r\n",
        "\x0b",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u1680",
        "the",
        "word",
        ",",
        ".",
    ],
]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def edge_case_texts(count: int) -> list[str]:
    """Generate texts from fragments that are likely to tokenize incorrectly if split at the wrong boundary."""
    rng = random.Random(count)
    return [
        "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randint(0, 40)))
        for _ in range(count)
    ]


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicates, and non-unique, negative or very large IDs."""
    rng = random.Random(0)
    duplicate_text = " ".join(random_words(rng, 60))
    long_text = " ".join(random_words(rng, 200_000))
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\n", "b"),
        (9004, duplicate_text, "a"),
        (9004, duplicate_text, "a"),
        (9004, " ".join(random_words(rng, 30)), "b"),
        (None, duplicate_text, "c"),
        (None, " ".join(random_words(rng, 25)), None),
        (None, None, None),
        (-5, "one", "é"),
        (2**62, long_text, "a"),
        (9005, "x" * 3000, "b"),
    ]


def documents(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from (doc_id, text, source) rows, adding n_chars and the CONFLICTING_COLUMNS."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    extra_cols = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select(
        "*", length("text").cast("bigint").alias("n_chars"), *extra_cols
    ).repartition(num_partitions)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_encode(tokenizer_name: str, texts: list[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def reference_decode(tokenizer_name: str, token_ids: list[list[int]]) -> list[str]:
    return Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).decode_batch(
        token_ids, skip_special_tokens=False
    )


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def token_ids_crc(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
