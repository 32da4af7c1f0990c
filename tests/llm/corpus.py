"""Small test corpora and helpers. All text is synthetic."""

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from payrel.workspace import literal_rows

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "row document origin size copies lot position epoch point tie arc rank stop shard slot "
    "fingerprint label stays ids decoded number rare count token n_tokens score pack host tokens "
    "words n_words features gains weight"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words ",
    "ΟΔΟΣ İstanbul ǅ ß é ﬁ 日本語、テスト 🙂🙂 \U0010ffff",
    "nul\x00 in\x1fside    spaces　\n\n\u0085 end  ",
    "it's 12,345.60 we'll <|endoftext|> and<|startoftext|>so <|ENDOFTEXT|>",
]


def generate_prose(n_words: int, seed: int = 0) -> str:
    """Generate sentences from random syllables, with a few frequent words and many rare ones."""
    rng = Random(seed)
    syllables = "ka ze vu qi ba fe gy jo xa wu".split()

    def generate_word() -> str:
        word = "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 2, 3, 4))))
        return rng.choice([word] * 8 + [word.title(), f"{word}."])

    return " ".join(generate_word() for _ in range(n_words))


def edge_case_rows() -> list[tuple]:
    """Return ``doc_id, text, source`` rows with nulls, a long text, and duplicate IDs and rows."""
    rows = [
        (i, text, ("a", "b", None)[i % 3]) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (20, generate_prose(40, 20), "a")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (20, generate_prose(30, 21), "b"),
        (None, generate_prose(25, 22), "b"),
        (None, None, None),
        (2**62, generate_prose(30_000, 23), "é"),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with up to two partitions and collision-prone extra columns."""
    docs_df = literal_rows(spark, rows, "doc_id long, text string, source string")
    return with_extra_columns(docs_df, CLASHING_COLUMNS)


def with_extra_columns(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    extra_columns = (
        lit("extra").alias(name) for name in [*column_names, "odd name.`x`"]
    )
    return df.coalesce(2).select("*", *extra_columns)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def lower_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def assert_runs_no_python(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
