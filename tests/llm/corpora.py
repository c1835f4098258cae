"""Small test corpora. All texts defined here are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support.build import table

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ro", "shi", "wa"],
    "bb": ["str", "ein", "ach", "pf", "ung", "ü", "ber", "keit"],
    "cc": ["до", "ра", "ми", "ну", "сто", "ва", "ль", "ко"],
}

# Column names that the operators use internally.
CLASHING_COLUMNS = [
    *(
        "key",
        "content",
        "range",
        "run",
        "rank",
        "band",
        "block",
        "slot",
        "shard",
        "node",
        "kept",
    ),
    *(
        "kept_id",
        "score",
        "verdict",
        "features",
        "ids",
        "start",
        "fingerprint",
        "document",
    ),
    *("quality", "vector", "copies", "n_links", "text_hash"),
]


def prose(seed, words=60, language="aa"):
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    ]
    sentences = [
        " ".join(random_words[start : start + 9]) for start in range(0, words, 9)
    ]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def edge_case_texts():
    """Return texts by ID: nulls, blanks, special characters, duplicates, extreme IDs and a long text."""
    return {
        -(2**63): prose(0),
        -5: None,
        0: "",
        1: " \t\r\n\x0b\x0c ",
        2: "one",
        3: "ONE two three\x00 \x01 İÉß 語 🙂 é <|endoftext|> it's 12,5",
        4: prose(1),
        5: prose(1),
        6: prose(1).replace(" ", " \n\t"),
        7: "a" * 700,
        8: "ab " * 400,
        9: prose(2, words=30_000),
        10: None,
        2**63 - 1: prose(3) + prose(0),
    }


def documents(spark, texts):
    """Create a documents DataFrame from an ID-to-text mapping or from (ID, text) pairs."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return table(spark, "doc_id long, text string", rows)


def with_clashing_columns_and_null_row(df):
    """Add columns whose names collide with the operators' internal columns, and an all-null row."""
    extended_df = df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("clutter")))
    schema = extended_df.schema.toNullable()
    null_row_df = table(df.sparkSession, schema, [[None] * len(schema)])
    return extended_df.union(null_row_df)


def read_sample_table(folder, name="documents"):
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()
