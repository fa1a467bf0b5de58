"""Builders for small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from fraudsieve.llm.queries import TOKENIZER_FILE
from fraudsieve.sources.workspace import create_local_dataframe

SYLLABLES = "ba ke di fo gu la me ni po ru sa te vi wo zu".split()

# Edge cases: null and empty text, unusual whitespace, non-Latin scripts and non-BMP characters.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n\n",
    "one",
    "Two WORDS",
    "12 345 !?",
    "no\xa0break\u2003here \x85 \x1c and\x00nul",
    "İstanbul ΟΔΟΣ Straße e\u0301 \u0301",
    "漢字かな交じり文 😀😀 𝒳",
)


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate random pseudowords mixed with English stop words, 12 words per line."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.2:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 3)))

    return "".join(
        random_word() + (" " if (i + 1) % 12 else "\n") for i in range(num_words)
    ).strip()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id, text`` and any ``extra_schema`` columns."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return create_local_dataframe(spark, rows, schema).repartition(3)


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
