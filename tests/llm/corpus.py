"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    score row spans names matches digest bounds start size count shard bucket length root kept masked vector segment
    original_id component license_id toxic draw a.b
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds have no significant overlap in word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Build an id/text DataFrame in up to three partitions, with extra columns that conflict with internal names."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return add_conflicting_columns(
        spark.createDataFrame(pa.table({id_col: ids, "text": texts})).coalesce(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each conflicting name not already in ``df``."""
    return df.withColumns(
        {
            name: lit("theirs")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def shingle_set(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    """Return the set of ``width``-word shingles. Shorter non-empty input yields a single shingle."""
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def tokenize_words(text: str | None) -> list[str]:
    """Split text into lowercase alphanumeric tokens."""
    return re.findall(r"[^\W_]+", (text or "").lower())
