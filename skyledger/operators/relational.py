"""Generic, domain-independent DataFrame helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.session import materialize


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so no Python worker is needed."""
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        F.inline(structs.cast(f"array<struct<{schema}>>"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Spark inlines a projected expression into every predicate that references it. It does not do so
    with the output of a generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def explode_matching_rules(
    rows: DataFrame, rules: Mapping[str, Column], rule_col: str
) -> DataFrame:
    """Return one row per input row and matching rule, with the rule's name in `rule_col`."""
    matched_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return rows.filter(reduce(or_, rules.values())).withColumn(
        rule_col, F.explode(matched_rules)
    )


def unpivot_values(
    rows: DataFrame,
    ids: Sequence[str],
    values: Mapping[str, Column],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row of `ids`, `name_col` and `value_col` per non-null entry of `values`.

    Unlike `DataFrame.unpivot`, this preserves partitioning, which avoids a downstream shuffle.
    """
    stack_args = [
        column for label, expr in values.items() for column in (F.lit(label), expr)
    ]
    stacked = rows.select(
        *ids, F.stack(F.lit(len(values)), *stack_args).alias(name_col, value_col)
    )
    return stacked.filter(F.col(value_col).isNotNull())


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit inside each task before the shuffle (for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so skewed groups are pruned map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, sorted by `order_by`."""
    return top_per_group(rows, keys, order_by, 1, "_place").drop("_place")


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign global 1-based row numbers without moving all rows to a single partition.

    Each range partition is sorted and numbered independently. Only the partition sizes are
    collected, to compute one offset per partition. The partitions are materialized first because
    Spark derives range boundaries from a sample, which could differ between evaluations.
    """
    # The generated id has the partition id in its upper bits and the row index in its lower bits.
    row_index_bits = 33
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        partitioned.withColumn("_id", F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright("_id", row_index_bits).cast("int")
    sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    # One JSON string keeps the plan far smaller than a literal for each of thousands of partitions.
    offset_array = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")
    row_index = F.col("_id").bitwiseAND((1 << row_index_bits) - 1)
    return partitioned.withColumn(
        output_col, F.get(offset_array, partition_id) + row_index
    ).drop("_id")
