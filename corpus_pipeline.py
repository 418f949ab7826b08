"""Pipeline from raw documents to a training batch plan: filter, deduplicate, decontaminate, redact secrets and pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``documents``,
``labels`` and ``benchmark``. Every stage except the last preserves the columns of ``docs``.

Every stage processes full texts and returns empty output for empty input. Null and empty texts pass through and end
up as rows without a batch. Rows with a null id are filtered by their text but never count as duplicates. Identical
rows are deduplicated in the second stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.jobs import read_table, toxicity_model
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.packing import plan_batches
from tillbook.llm.secrets import redact_secrets
from tillbook.llm.tokens import Tokenizer
from tillbook.llm.toxicity import drop_toxic
from tillbook.sinks.scratch import stage_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster linked by a similarity of at least 80%."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of any benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of the remaining documents to a length bucket and a batch."""
    return plan_batches(docs, Tokenizer(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    return _run_first_stages(len(STAGES), spark, sf_dir)


def _run_first_stages(n_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first ``n_stages`` stages, cleaning up each stage's files once the next has been written."""
    if n_stages == 0:
        return read_table(spark, sf_dir, "documents")
    _, stage_fn = STAGES[n_stages - 1]
    return stage_and_clean_up(
        spark,
        lambda: stage_fn(spark, _run_first_stages(n_stages - 1, spark, sf_dir), sf_dir),
    )
