"""Small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tieout.llm import jobs
from tieout.llm.words import get_tokenizer_path

BYTE_TOKENIZER = get_tokenizer_path(jobs.BYTE_TOKENIZER)
WORD_TOKENIZER = get_tokenizer_path(jobs.WORD_TOKENIZER)

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "id",
    "key",
    "digest",
    "winner",
    "position",
    "kept",
    "score",
    "fingerprint",
    "label",
    "a.b",
)


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 420_000)

EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (
        5,
        "It's  naïve:\u00a0 İstanbul ΟΔΟΣ e\u0301 日本語\u3000 🙂\x00 \x1c 12345\n\n end ",
    ),
    (6, "a  <|endoftext|> b<|endoftext|><|startoftext|>"),
    (7, generate_text(1, 120)),
    (7, generate_text(1, 120)),
    (7, generate_text(2, 120)),
    (None, generate_text(2, 120)),
    (None, generate_text(3, 120)),
    (-8, generate_text(1, 120).replace(" ", "\n ")),
    (9, "a" * 3001),
    (2**62, LONG_TEXT),
]


def corpus(spark, rows: Sequence[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (id, text) or (id, text, language) rows, with extra columns to test name collisions."""
    ids, texts, languages = ([(*row, None)[i] for row in rows] for i in range(3))
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    docs = spark.createDataFrame(
        pa.table([ids, texts, languages], schema=schema)
    ).repartition(partitions)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def build_corpus_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Return the rows that ``corpus`` produces for the given (id, text) pairs."""
    return [(*row, None, *CONFLICTING_COLUMN_NAMES) for row in rows]


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))
