"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

Document = tuple[int | None, str | None]

# Column names that operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    *(
        "id",
        "variant",
        "row",
        "order",
        "slice",
        "slices",
        "hash",
        "content",
        "digest",
        "node",
    ),
    *(
        "data",
        "start",
        "spans",
        "hits",
        "words",
        "ids",
        "verdict",
        "grade",
        "n_words",
        "a.b",
    ),
)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with operators' internal ones."""
    docs = make_df(spark, "doc_id long, text string", rows)
    return docs.withColumns({name: F.lit(name) for name in COLLIDING_COLUMN_NAMES})


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate a text of random words, some of which contain multi-byte characters."""
    return " ".join(unique_word(rng.randrange(vocab_size)) for _ in range(num_words))


def unique_word(number: int) -> str:
    """Map a number to a unique alphabetic word."""
    return "".join("taenoisrhé"[int(digit)] for digit in str(number))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = unique_word(rng.randrange(10**5, 10**6))
    return " ".join(words)


def edge_case_documents(first_id: int = 9_000) -> list[Document]:
    """Return nulls, blanks, duplicate rows and IDs, repetitive and long texts, and rare characters."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 70)
    shared_text = random_text(rng, 70)
    texts = [
        *(None, None, "", " ", " \t\n\v\f\r ", " " * 40 + "far" + " " * 17),
        *("one", "One", "one two"),
        *("a\0b \0", "x\xa0y\x1cz\x85", "▁ ▁▁x <s> </s> 🙂 梦\U0010fffd ﬁ İß"),
        *("ab" * 700, "la " * 150, "z" * 5_000),
        random_text(rng, 70_000),
        "\n" + shared_text.replace(" ", " \t") + "\n",
    ]
    rows: list[Document] = list(enumerate(texts, first_id))
    rows += [(first_id - 1, duplicate_text)] * 2 + [
        (None, shared_text),
        (None, None),
        (None, random_text(rng, 30)),
    ]
    return rows + [
        (-5, random_text(rng, 30)),
        (-5, random_text(rng, 30)),
        (first_id - 2, shared_text),
    ]


def read_documents(data_dir: str) -> list[Document]:
    """Read the ID and text of each document in ``data_dir``."""
    return read_columns(data_dir, "documents", ["doc_id", "text"])


def read_columns(data_dir: str, table: str, columns: Sequence[str]) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as row tuples."""
    values = pq.read_table(
        Path(data_dir) / f"{table}.parquet", columns=columns
    ).to_pydict()
    return list(zip(*values.values()))


def encode_utf8(text: str | None) -> bytes:
    """Encode text as UTF-8, treating null as an empty string."""
    return (text or "").encode()


def digest(data: str | bytes) -> str:
    """Return the SHA-256 hex digest of a string or bytes."""
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders IDs with nulls last."""
    return doc_id is None, doc_id
