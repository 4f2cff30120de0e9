"""Small test corpora. All text here is synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import get_physical_plan

FUNCTION_WORDS = "the of and to a in is that it for".split()
SYLLABLES = "ka lo mi ne su ra ti vo pe du ba ñe zü".split()

# Nulls, blanks, unusual whitespace, non-BMP characters, a duplicate row and a duplicate ID.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "One"),
    (9005, "ÉCOLE Straße İ\u00a0x \u2003y\x1cz \x00 😀😀 end\r\n"),
    (9006, "twice the same row"),
    (9006, "twice the same row"),
    (9006, "same id, another text"),
    (None, "a row without an id"),
    (None, None),
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a mix of synthetic words and function words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


def make_df(spark: SparkSession, rows: list[tuple], **column_types: str) -> DataFrame:
    """Create a three-partition DataFrame from rows and an Arrow type name for each column."""
    columns = {
        name: pa.array([row[index] for row in rows], data_type)
        for index, (name, data_type) in enumerate(column_types.items())
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id="int64", text="string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal and output columns."""
    names = """row digest fingerprint original kept n_words leaks more_leaks host path rule verdict
        best boilerplate removed lines_removed learn unit score start length group offset spans
        n_tokens n_bytes node position depth _text _their_ _their_host a.b""".split()
    return df.select(
        "*", *(lit("x").alias(name) for name in names if name not in df.columns)
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        os.path.join(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        node in get_physical_plan(df) for node in ("Python", "InArrow", "InPandas")
    )
