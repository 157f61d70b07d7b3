"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wearline.operators.relational import create_literal_dataframe

SYLLABLES = {
    "north": "ka ko ku ta to tu ri ro na no sha ki".split(),
    "south": "bel mé dor vin lu que çà fle gré po il eu".split(),
    "east": "да не по ра то ли ко ст ов ен ми жи".split(),
}


def words(n: int, seed: int, lang: str = "north") -> list[str]:
    """Generate ``n`` random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(n)
    ]


def generate_text(n_words: int, seed: int, lang: str = "north") -> str:
    """Generate ``n_words`` random words, grouped into eight-word sentences."""
    sampled_words = words(n_words, seed, lang)
    return " ".join(
        " ".join(sampled_words[i : i + 8]).capitalize() + "."
        for i in range(0, n_words, 8)
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return create_literal_dataframe(spark, rows, StructType.fromDDL(schema)).coalesce(3)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add literal columns, each set to its own name, to test for column name collisions."""
    return docs.withColumns({name: lit(name) for name in column_names})


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows sorted by ``doc_id``, nulls first."""
    return sorted(
        df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )
