"""Session views and SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The statement the extract service runs over its source view.
EXTRACT_STATEMENT = "SELECT ID, DATA FROM {source} LIMIT {cap}"


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Bind ``name`` to ``df`` in the session, replacing any earlier binding."""
    df.createOrReplaceTempView(name)
    return df


def drop_view(spark: SparkSession, name: str) -> bool:
    """Unbind ``name``; False when it was not bound. DataFrames built from it stay usable."""
    return spark.catalog.dropTempView(name)


def run_sql(spark: SparkSession, statement: str, **tables: DataFrame) -> DataFrame:
    """Run SQL where ``{name}`` placeholders stand for the DataFrames given.

    The tables are passed as statement arguments, so no view is left behind and
    concurrent jobs on one session cannot see each other's tables. The statement runs
    in the session the tables belong to.
    """
    session = next(iter(tables.values())).sparkSession if tables else spark
    return session.sql(statement, **tables)


def extract_sql(spark: SparkSession, source: DataFrame, cap: int = 100_000) -> DataFrame:
    """The service's extract statement (ID and DATA, capped) over ``source``."""
    return run_sql(spark, EXTRACT_STATEMENT.replace("{cap}", str(int(cap))), source=source)
