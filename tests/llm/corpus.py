"""Small synthetic document tables for tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row id block fields words first ids fingerprint kept count host a.b".split()
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vé zü"
) -> str:
    """Generate ``num_words`` random words from ``syllables``."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicates, and conflicting IDs."""
    sample_text = generate_text(1, 80)
    return [
        (1, sample_text),
        (1, sample_text),
        (1, generate_text(2, 40)),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, "x"),
        (6, generate_text(3, 40_000) + sample_text),
        (7, "a" * 5_000),
        (8, "a" * 70 + "\0" * 70),
        (9, "ΟΔΟΣ İstanbul 日本語のテキスト 😀  é " * 5),
        (-5, "\0" * 60),
        (None, sample_text),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CLASHING_COLUMNS``, with its name as a literal value."""
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns)))


def run_reference_sql(statement: str, **tables: DataFrame) -> pa.Table:
    """Run ``statement`` in DuckDB with ``tables`` registered by name."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()
