"""Synthetic test documents and helpers. Documents use generated words, never real text."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listinglens.llm.tables import SCHEMAS

SYLLABLES = {
    "ka": "ka ko ki ta to mi na ru".split(),
    "sv": "sver brin gls dorf hjä lund byg vst".split(),
    "el": "λο γα μη τρο πε νι σου δα".split(),
}

# Output and intermediate column names used by the operators, plus two names that need escaping.
CONFLICTING_COLUMN_NAMES = """
    accepted block classes content count document features fields fingerprint first fold group hash
    host ids key label lane lanes Leaks length lot n_words offset path prediction probability ranges
    rawPrediction raw_score removals root row rule SCORE start statistics stays value vector verdict
    a.b `quoted`
""".split()


def generate_text(seed: int, words: int = 80, language: str = "ka") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(_table(rows, schema), schema)


def create_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, rows, "doc_id BIGINT, text STRING")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extended_df = rows.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    return extended_df.select("*", F.lit(1).alias("twice"), F.lit(2).alias("twice"))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null and empty texts, null and duplicate IDs, duplicate rows and a very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c"),
        (None, generate_text(4)),
        (None, None),
        (5, generate_text(5)),
        (5, generate_text(5)),
        (5, generate_text(6)),
        (-7, "ÄÖÜ ß İ 😀 漢字\x00\u00a0x\u2028y"),
        (8, generate_text(8, words=100_000)),
    ]


def count_rows(rows: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, for order-independent comparisons."""
    return Counter(map(tuple, rows.select(*columns or ["*"]).collect()))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables to ``data_dir`` and return its path; omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def count_duckdb_rows(data_dir: str, query: str) -> Counter:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return Counter(connection.sql(query).fetchall())


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
