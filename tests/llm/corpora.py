"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeeper.workspace import create_small_dataframe

Document = tuple[int | None, str | None]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row group draw handle count size words place width shingle start length ids offset score point vector "
    "position host node region island measures rejected shard n_tokens first total salt number rows stays"
).split()


def build_lexicon(syllables: str) -> list[str]:
    return [
        "".join(parts)
        for count in (1, 2, 3)
        for parts in product(syllables.split(), repeat=count)
    ]


WORDS = build_lexicon("ka lo mi ren tu sa vi é")


def generate_text(
    rng: random.Random, num_words: int, vocabulary: list[str] = WORDS
) -> str:
    """Generate random text with a skewed word frequency distribution, as in natural language."""
    return " ".join(
        vocabulary[int(len(vocabulary) * rng.random() ** 3)] for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def edge_case_documents(long_doc_words: int = 30_000) -> list[Document]:
    """Return documents covering nulls, empty and long texts, unusual characters, and duplicate rows and ids."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "oNE"),
        (
            9006,
            "ÉA éa\u00a0b  c\x00d \u2003 e\n\n  f 你好 世界 😀 it's 12 <|endoftext|> !  ",
        ),
        (9007, generate_text(rng, long_doc_words)),
        (9008, "x" * 20_000),
        (9009, duplicate_text),
        (9009, duplicate_text),
        (9009, generate_text(rng, 30)),
        (None, duplicate_text),
        (None, generate_text(rng, 25)),
        (None, None),
        (-(2**63), generate_text(rng, 10)),
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame from `rows`, with extra columns that collide with internal column names."""
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), "doc_id bigint, text string")
    )


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
