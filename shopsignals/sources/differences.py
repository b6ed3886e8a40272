"""Two versions of a table compared row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each different row once (``row``), with how often it stands in either table.

    Only the columns of ``after`` count, and values of ``before`` first take
    their types. NULL equals NULL, text must match exactly, and structs and lists are
    compared value by value. Repeated rows are counted where they are read.
    """
    kinds = {f.name: f.dataType.simpleString() for f in after.schema}
    cast = [
        F.col(f"`{name}`") if before.schema[name].dataType == after.schema[name].dataType else F.col(f"`{name}`").try_cast(kind).alias(name)
        for name, kind in kinds.items()
    ]
    sides = [
        frame.select(F.struct(*columns).alias("row"), F.lit(n).alias("_before"))
        for frame, columns, n in ((before, cast, 1), (after, [F.col(f"`{name}`") for name in kinds], 0))
    ]
    return sides[0].union(sides[1]).groupBy("row").agg(
        F.count_if(F.col("_before") == 1).alias("n_before"), F.count_if(F.col("_before") == 0).alias("n_after")
    )


def store_differences(compared: DataFrame, folder: str) -> tuple[int, int, int]:
    """Write the rows of :func:`compare_rows` that differ, and count all rows on the way.

    Writes ``side`` (raw or clean), ``row_count`` and ``row`` (JSON) to
    ``folder``. Returns how many rows the tables have and how many are in both.
    """
    seen = Observation()
    sums = {"before": F.sum("n_before"), "after": F.sum("n_after"), "both": F.sum(F.least("n_before", "n_after"))}
    more = F.col("n_before") - F.col("n_after")
    differing = compared.observe(seen, *(total.alias(name) for name, total in sums.items())).where(more != 0)
    differing.select(
        F.when(more > 0, "raw").otherwise("clean").alias("side"), F.abs(more).alias("row_count"), F.to_json("row", {"ignoreNullFields": "false"}).alias("row")
    ).write.mode("overwrite").parquet(folder)
    return tuple(seen.get[name] or 0 for name in sums)
