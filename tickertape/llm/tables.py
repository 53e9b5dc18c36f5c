"""Reading corpus tables and storing intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickertape.session import run_dir, table_path

#: A word: a run of characters other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


#: The folders that this process has stored tables in, oldest first.
_made: list[str] = []


def record(**columns: T.DataType) -> T.StructType:
    """A schema from names and types, for functions that executors import without a session."""
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of df written once to the shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = run_dir(df.sparkSession, name)
    _made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """The rows of make(), stored. The tables that make() stored on the way are deleted.

    They are needed only until the result is complete, and would fill the disk of a long job.
    """
    before = len(_made)
    result = stored(make(), name)
    spark, on_the_way = result.sparkSession, _made[before:-1]
    del _made[before:]
    for path in on_the_way:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def keep_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id is among ids; a NULL id matches a NULL id."""
    ids = ids.select(ids["doc_id"].alias("_kept_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept_id"]), "left_semi")
