"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sql_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id variant row key size score label node group anchor bytes start spans kept weight draw "
    "offset slot shard range length piece fingerprint digest n_words taken"
).split()

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})


def generate_text(n_words: int, seed: int) -> str:
    """Generate random words mixed with a few common stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "a", "is", "of", "and"])
        return "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(3, 8)))

    return " ".join(generate_word() for _ in range(n_words))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, blank and very long text, duplicate rows and ids, and null ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, generate_text(60_000, 903)),
        (904, generate_text(80, 904)),
        (904, generate_text(80, 904)),
        (905, generate_text(70, 905)),
        (905, generate_text(90, 906)),
        (None, generate_text(60, 907)),
        (None, None),
        (-(2**63), "Ünï cödé \x00 😀 İ"),
    ]


def make_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])``, adding columns to test name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS} | {
        "map": F.create_map(F.lit(1), F.lit(2))
    }
    docs = spark.createDataFrame(table).repartition(3)
    return docs.withColumns(extra_columns | {"n_chars": F.length("text").cast("long")})


def read_document_texts(folder: str) -> list[tuple]:
    return sql_rows(folder, "SELECT doc_id, text FROM documents")
