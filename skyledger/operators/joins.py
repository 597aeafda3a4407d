"""Join helpers that handle data skew.

Most operators aggregate before joining, which eliminates hot keys. Salted joins are for operators
that must preserve every row of a table with an unbounded number of rows per key. The salt is a hash
of the row's own columns, so predicate pushdown still works and task retries partition rows
deterministically. Rows that also share those column values are left to Spark's skew join handling.
Only `build_sized_bloom_filter` triggers a Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import shuffle_partitions

MAX_CODES = 10_000
_LOOKUP_REPLICATION_FACTOR = 8
_BITS_PER_KEY = 16
_FEWEST_BITS, _MOST_BITS = 2**18, 2**28
_WORDS_PER_TASK = 2**16


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join `rows` to a much smaller `lookup`, scanning `rows` once.

    Every key is salted into a small, fixed number of buckets, and the lookup is replicated to each.
    The lookup is always the build side, as Spark would mistake well-compressed `rows` as smaller.
    """
    salted_lookup = lookup.hint("shuffle_hash").withColumn(
        "_salt", F.lit(list(range(_LOOKUP_REPLICATION_FACTOR)))
    )
    return _join_salted(
        _add_salt(rows, salt_columns, _LOOKUP_REPLICATION_FACTOR),
        salted_lookup,
        keys,
        how,
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join `rows` to a `table` of any size that has few rows per key.

    Each `table` row is replicated only to the salts present for its key: once for a rare key, and
    to every partition for a hot key. Collecting those salts requires a second scan of `rows`.
    """
    salted = _add_salt(rows, salt_columns, shuffle_partitions(rows.sparkSession))
    salts_by_key = salted.groupBy(*keys).agg(F.collect_set("_salt").alias("_salt"))
    return _join_salted(salted, salts_by_key.join(table, list(keys)), keys, how)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add window-style group aggregates to each row without shuffling a group to one partition.

    Drops rows with a null key and rows whose group fails the `having` condition. Scans `rows`
    twice.
    """
    salted = _add_salt(rows, salt_columns, shuffle_partitions(rows.sparkSession))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = salted.groupBy(*keys).agg(
        *agg_exprs, F.collect_set("_salt").alias("_salt")
    )
    return _join_salted(
        salted, groups if having is None else groups.filter(having), keys, "inner"
    )


def _add_salt(
    rows: DataFrame, salt_columns: Sequence[str], num_salts: int
) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.hash(*salt_columns), F.lit(num_salts)))


def _join_salted(
    salted: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Explode the `_salt` array of `table`, then join on the keys and salt."""
    replicated = table.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def build_bloom_filter(
    others: DataFrame, keys: Sequence[Column | str], num_bits: int = 2**18
) -> Column:
    """Build a Bloom filter predicate that tests whether a row's `keys` may occur in `others`.

    The key hash is looked up in a bitmap of `num_bits`, so a large table is filtered during its
    scan regardless of the size of `others`. False positives are possible, so an exact join must
    follow. Matching is null-safe.
    """
    bit_index = F.xxhash64(*keys).bitwiseAND(num_bits - 1)
    word_index = F.shiftright(bit_index, 6)
    bit_offset = bit_index.bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
    num_partitions = max(num_bits // 64 // _WORDS_PER_TASK, 1)
    zero_words = others.sparkSession.range(
        0, num_bits // 64, 1, num_partitions
    ).withColumn("marks", F.lit(0))
    if num_partitions == 1:
        words = zero_words.union(
            others.groupBy(word_index).agg(F.bit_or(bit_mask))
        ).coalesce(1)
    else:
        words = zero_words.union(others.select(word_index, bit_mask))
    words = words.groupBy("id").agg(F.bit_or("marks").alias("marks"))
    sorted_words = F.sort_array(F.collect_list(F.struct("id", "marks")))["marks"]
    chunks = (
        words.groupBy(F.expr(f"id div {_WORDS_PER_TASK}"))
        .agg(sorted_words)
        .toDF("id", "marks")
    )
    bitmap = chunks.agg(F.flatten(sorted_words))
    return F.bit_get(F.get(bitmap.scalar(), word_index.cast("int")), bit_offset) == 1


def build_sized_bloom_filter(others: DataFrame, keys: Sequence[Column | str]) -> Column:
    """Build a Bloom filter sized to the key cardinality, which requires a scan of `others`.

    The bitmap is capped at 32 MB. Beyond that, false positives increase but no match is lost.
    """
    (key_count,) = others.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()
    num_bits = 1 << (key_count * _BITS_PER_KEY).bit_length()
    return build_bloom_filter(
        others, keys, min(max(num_bits, _FEWEST_BITS), _MOST_BITS)
    )


def hint_broadcast(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table of elements, quality flags or countries.

    These tables have one row per source-defined code, a few hundred at most regardless of archive
    size. They are always broadcast, since a shuffle on such low-cardinality keys would be skewed.
    User-supplied lookup tables with more than `MAX_CODES` rows are rejected at load time.
    """
    return F.broadcast(df)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint for a join in which both sides grow with the readings.

    Spark estimates by file size and would otherwise broadcast millions of well-compressed rows.
    """
    return df.hint("merge")


def join_per_station(
    days: DataFrame, station_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows that are partitioned by station to a table with few rows per station.

    Only the small table is shuffled, and `days` keeps its partitioning. Nothing is broadcast, so
    the query plan is the same for a network of any size.
    """
    return days.join(station_lookup.hint("shuffle_hash"), "station_id", how)


def null_safe_anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not occur in `others`, using null-safe equality."""
    other_keys = others.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    join_condition = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return rows.join(hint_shuffle_join(other_keys), join_condition, "left_anti")


def mark_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` for whether the row's keys occur in `others`, without fan-out."""
    distinct_keys = others.select(*keys).distinct().withColumn(flag_column, F.lit(True))
    return rows.join(distinct_keys, list(keys), "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )
