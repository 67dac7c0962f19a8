"""Synthetic documents and helpers for the corpus tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = (
    "ba",
    "ché",
    "di",
    "en",
    "fo",
    "gu",
    "in",
    "ka",
    "lo",
    "mü",
    "ne",
    "or",
    "pa",
    "ri",
    "st",
    "tu",
)

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "content",
    "bytes",
    "size",
    "start",
    "group",
    "rank",
    "lane",
    "token",
    "count",
    "a.b",
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of synthetic words. Different seeds produce texts with no shared passages."""
    rng = Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        f"{word}." if i % 11 == 10 else word if i % 11 else word.title()
        for i, word in enumerate(words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = Random(str(seed)), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return add_conflicting_columns(table(spark, "doc_id bigint, text string", rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(f"my {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def collect_checking_passthrough(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, asserting that the conflicting columns passed through unchanged."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns) and set(CONFLICTING_COLUMNS) <= set(
        df.columns
    )
    assert all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )
    return [tuple(row[name] for name in columns) for row in rows]


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (None, None),
    (None, generate_text("no id", 60)),
    (903, generate_text("repeated row", 60)),
    (903, generate_text("repeated row", 60)),
    (904, generate_text("shared id", 60)),
    (904, generate_text("same id, other text", 60)),
    (-5, "日本語 😀 e\u0301\u00a0 \x00 <|endoftext|> it's"),
    (905, generate_text("very long", 40_000)),
]
