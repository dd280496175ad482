"""Data-quality profile of a table's string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE_CLASS = "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
BLANK_PATTERN = "^" + WHITE_SPACE_CLASS + "+$"


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, NULLs, empty strings and white-space-only values.

    One aggregate pass computes every count; the wide row is then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(col == F.lit("")).alias(f"{c}__empty"),
            F.count_if(col.rlike(BLANK_PATTERN)).alias(f"{c}__blank"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("n_null"),
                F.col(f"{c}__empty").alias("n_empty"),
                F.col(f"{c}__blank").alias("n_blank"),
            )
            for c in columns
        ]
    )
    return wide.select("n_rows", F.explode(rows).alias("r")).select(
        "r.column_name", "n_rows", "r.n_null", "r.n_empty", "r.n_blank"
    )
