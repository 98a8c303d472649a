"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import frame

# Column names that the operators use internally, plus some that need quoting.
CLASHING_COLUMNS = (
    "all band content counts first found group language line node number one other others place prefix rarities region "
    "row set size spans start statistics text_hash tokens vector wanted words a.b x`y"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random,
    count: int,
    syllables: str = "ka lo mi ne su ta ri vo pe da gu shi",
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_paragraphs(rng: random.Random, count: int, **word_options: str) -> str:
    """Generate roughly `count` random words, split into sentences and lines."""
    sentences = [
        " ".join(random_words(rng, rng.randint(4, 16), **word_options)).capitalize()
        + "."
        for _ in range(count // 10)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def edited(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(99)
    text = random_paragraphs(rng, 120)
    long_text = random_paragraphs(rng, 60_000)
    texts = [
        None,
        "",
        " \t\n\r\v\f",
        "x",
        "\x00",
        "😀 𝒳  é",
        "a" * 300_000,
        long_text,
        f"{long_text} more",
        text,
    ]
    duplicate_rows = [
        (9000, text),
        (9000, text),
        (9000, random_paragraphs(rng, 120)),
        (None, text),
        (None, None),
        (-5, text),
    ]
    return [*enumerate(texts, 8000), *duplicate_rows]


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id` and `text`, with each of `CLASHING_COLUMNS` set to "kept"."""
    docs = frame(spark, rows, "doc_id long, text string").repartition(3)
    return docs.select("*", *(lit("kept").alias(name) for name in CLASHING_COLUMNS))


def assert_other_columns_preserved(rows: list[Row], but: tuple[str, ...] = ()) -> None:
    assert all(
        row[name] == "kept"
        for row in rows
        for name in CLASHING_COLUMNS
        if name not in but
    )
