"""Data documentation: a profile of every column of the named relations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.functions.numeric import finite


def distinct_values(c: Column, precision: int) -> Column:
    """An estimate of the different values; all kinds are counted by their text, of which none is empty."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")), precision))


def column_profile(field: T.StructField, position: int, precision: int) -> Column:
    """An aggregate that describes one column; NaN counts as a value but not in the range."""
    c, kind = F.col(f"`{field.name}`"), field.dataType
    number = isinstance(kind, T.NumericType)
    time = isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType))
    value = finite(c) if isinstance(kind, (T.DoubleType, T.FloatType)) else c
    of = lambda pick: (pick(value) if number else F.lit(None)).cast("double")
    at = lambda pick: (pick(c) if time else F.lit(None)).cast("timestamp_ntz")
    return F.struct(
        F.lit(field.name).alias("column_name"), F.lit(position).alias("position"), F.lit(kind.simpleString()).alias("data_type"),
        F.count(F.lit(1)).alias("rows"), F.count_if(c.isNull()).alias("nulls"), distinct_values(c, precision).alias("distinct_values"),
        of(F.min).alias("number_min"), of(F.max).alias("number_max"), at(F.min).alias("time_min"), at(F.max).alias("time_max"),
        (F.max(F.length(c)) if isinstance(kind, T.StringType) else F.lit(None)).cast("int").alias("max_length"))


def data_catalog(relations: dict[str, DataFrame], precision: int = 14, parts: dict[str, tuple[str, list[str]]] | None = None) -> DataFrame:
    """One row per relation and column. Each relation is read once, whatever the number of columns.

    ``parts`` names relations that consist of columns of another one, with all its rows. They are listed
    like the others, but their columns are profiled together with those of that relation, not again.
    Distinct counts come from sketches of 2^precision counters, whose standard error is below 1 %
    at 14. All else is exact.
    """
    def profile(name: str, df: DataFrame) -> DataFrame:
        one = df.agg(*[column_profile(f, i, precision).alias(f"_{i}") for i, f in enumerate(df.schema.fields, 1)])
        listed = {name: df.columns} | {part: columns for part, (whole, columns) in (parts or {}).items() if whole == name}
        rows = [F.struct(F.lit(relation).alias("relation"), F.col(f"_{df.columns.index(c) + 1}").withField("position", F.lit(i)).alias("_profile"))
                for relation, columns in listed.items() for i, c in enumerate(columns, 1)]
        return one.select(F.inline(F.array(*rows))).select("relation", "_profile.*")

    return reduce(DataFrame.unionByName, [profile(*r) for r in relations.items()])
