"""Test helpers and small corpora. All text is synthetic."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key link row size kept text_hash fingerprint component first start length ids score toxic words seeds item_id "
    "coverage host path rule verdict payload file offset origin spans lang_pred _salt _place _slice"
).split()


def generate_text(seed, num_words, vocab_size=2000):
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(num_words))


def _make_word(word_id):
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[position % 5]
        for position, digit in enumerate(str(word_id))
    )


# Nulls, empty and very long texts, duplicate rows, duplicate and extreme ids, and non-Latin scripts.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One Two"),
    (4, "One Two"),
    (4, "same id, other text"),
    (None, "no id at all"),
    (None, "one two"),
    (None, None),
    (-(2**63), "École 東京 😀 é   İ ΑΣ \x00 end"),
    (2**63 - 1, "école 東京 😀 é   İ ΑΣ \x00 END"),
    (5, generate_text(5, 120_000)),
    (6, "x" * 30_000),
]


def make_documents_df(spark, rows):
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_ids(tokenizer_name, texts, eos_token_id):
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        [t or "" for t in texts], False, False
    )
    return [[*encoding.ids, eos_token_id] for encoding in encodings]


def query_duckdb_rows(sql, **tables):
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return sort_rows(
            zip(
                *(
                    column.to_pylist()
                    for column in pa.table(connection.sql(sql)).columns
                )
            )
        )
