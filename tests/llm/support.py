"""Synthetic data generators and shared helpers for the LLM tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from growthledger.operators.small import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Use more shuffle partitions and disable AQE coalescing and auto-broadcast, so small inputs are planned like large ones.
LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Output and intermediate column names used by the operators, for testing name collisions.
_CLASHING_COLUMNS = """
    block chance component_id copies copy count digest document fingerprint found group hash host key lang_pred leaks
    log_ratio lot part path payload rank rule score shard size spans stratum target toxic verdict whole _place a.b
""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu va ze"
) -> str:
    """Generate deterministic text of synthetic words from a seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame, padding missing trailing columns with nulls."""
    return create_small_df(
        spark, [(*row, None, None, None)[:5] for row in rows], DOCUMENT_SCHEMA
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in _CLASHING_COLUMNS
            if name not in df.columns
        ],
    )


def collect_doc_ids(docs_df: DataFrame) -> list[int | None]:
    return sorted(
        docs_df.select("doc_id").toArrow()[0].to_pylist(),
        key=lambda doc_id: (doc_id is None, doc_id),
    )


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the corpus Parquet tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(query).to_arrow_table()
