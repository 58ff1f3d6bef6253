"""Merge sightings of an order or a person into one record.

Rules:

* Inside one sheet only the first row (lowest ``row_idx``) of a key counts; a
  later repeat is discarded whole, even when it holds values the first lacks.
* Across sheets every column takes its first non-null value in precedence
  order (by default workbook path in code-point order, then sheet position).
  A stored non-null value is never replaced.
* Orders are keyed by the exact order-ID text; people by their exact cleaned
  names (a wider person key, such as names plus date of birth, is a parameter).
* Each order's gaps are filled from the person with the same key; keys
  carried by very many orders are split over several join tasks, by AQE at
  runtime or by explicit salting.

Plan shape: the per-sheet dedupe is a ``row_number`` window over rows that were
shuffled by sheet and key as they are; the cross-sheet merge is one aggregation of guarded ``min_by`` columns.  For people
it aggregates partially on the map side, so a placeholder person that appears on
a large share of rows is reduced per task before it is shuffled; the rows of
orders are shuffled first (``gather``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.sources.config import RecordSchema

PATH_PRECEDENCE = ("path", "sheet_idx", "sheet_id")
RANK_PRECEDENCE = ("sheet_rank",)  # the same order as one number
ARRIVAL_PRECEDENCE = ("arrived_at", "path", "sheet_idx", "sheet_id")


def person_key(schema: RecordSchema, with_dob: bool = False) -> tuple[str, ...]:
    key = (schema.first_col, schema.last_col)
    if with_dob:
        if not schema.dob_col:
            raise ValueError("the configuration has no date-of-birth column")
        key += (schema.dob_col,)
    return key


def keep_first_per_sheet(df: DataFrame, key: Sequence[str], sheet: str = "sheet_id", order: str = "row_idx") -> DataFrame:
    """One row per (sheet, key): the one with the lowest ``order`` value.

    Rows are shuffled before they are sorted.  Otherwise Spark would sort all whole rows
    of an input split once more to drop repeats early, which are few, and spill them.
    """
    w = Window.partitionBy(sheet, *key).orderBy(order)
    return df.repartition(sheet, *key).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def order_rows(clean: DataFrame, schema: RecordSchema) -> DataFrame:
    """Rows that carry an order ID; an ID of only whitespace counts as present."""
    return clean.filter(F.col(schema.id_col).isNotNull())


def person_rows(clean: DataFrame, schema: RecordSchema, key: Sequence[str] | None = None) -> DataFrame:
    """ID-less rows whose whole person key is present."""
    key = tuple(key or person_key(schema))
    cond = F.col(schema.id_col).isNull()
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return clean.filter(cond)


def kept_order_rows(clean: DataFrame, schema: RecordSchema) -> DataFrame:
    return keep_first_per_sheet(order_rows(clean, schema), [schema.id_col])


def kept_person_rows(clean: DataFrame, schema: RecordSchema, key: Sequence[str] | None = None) -> DataFrame:
    key = tuple(key or person_key(schema))
    return keep_first_per_sheet(person_rows(clean, schema, key), key)


def dedupe_keep_first(
    clean: DataFrame, schema: RecordSchema, key: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """(kept order rows, kept ID-less rows): the first row of every key within each sheet.

    Order rows are keyed by the exact order ID; ID-less rows by the person
    key and need all of it; ID-less rows missing a name are left out.
    """
    return kept_order_rows(clean, schema), kept_person_rows(clean, schema, key)


def first_non_null(c: str, precedence: Sequence[str]) -> Column:
    """The value of ``c`` on the earliest row (by precedence) where it is non-null."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*precedence)))


def merge_first_non_null(df: DataFrame, key: Sequence[str], columns: Sequence[str], precedence: Sequence[str]) -> DataFrame:
    """One row per key; each column takes its first non-null value in precedence order."""
    return df.groupBy(*key).agg(*[first_non_null(c, precedence).alias(c) for c in columns])


def gather(kept: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicated rows, shuffled as they are so that a key's rows meet before they are aggregated.

    An order stands in few sheets, so aggregating on the map side first would merge
    little, and send every value with a copy of its precedence.  No key gets more
    than one row of each sheet.
    """
    return kept.repartition(*key)


def merge_orders(kept: DataFrame, schema: RecordSchema, precedence: Sequence[str] = PATH_PRECEDENCE) -> DataFrame:
    """One record per exact order ID from the kept order rows."""
    merged = merge_first_non_null(gather(kept, [schema.id_col]), [schema.id_col], schema.value_names, precedence)
    return merged.select(*schema.names)


def merge_people(
    kept: DataFrame, schema: RecordSchema, key: Sequence[str] | None = None, precedence: Sequence[str] = PATH_PRECEDENCE
) -> DataFrame:
    """One record per person key from the kept ID-less rows; the order ID is null."""
    key = tuple(key or person_key(schema))
    others = [c for c in schema.value_names if c not in key]
    merged = merge_first_non_null(kept, key, others, precedence)
    return merged.withColumn(schema.id_col, F.lit(None).cast("string")).select(*schema.names)


def enrich_orders(
    orders: DataFrame,
    people: DataFrame,
    schema: RecordSchema,
    key: Sequence[str] | None = None,
    heavy_orders: int | None = None,
) -> DataFrame:
    """Fill each null column of an order from the person with the same key.

    The order's own values win; orders with a null key part or no matching
    person are unchanged; the order ID is never filled.  People are unique on
    the key, so the join is many-to-one.

    A placeholder name can carry a large share of all orders.  By default the
    join is left to AQE, which measures the shuffled partitions and splits a
    skewed one on the order side.  With ``heavy_orders`` the split is
    explicit: keys with more than that many orders spread their orders over
    ``ceil(n / heavy_orders)`` salts by order ID and repeat the person row
    once per salt; at most ``#orders / heavy_orders`` keys qualify, which
    bounds the broadcast list.  Finding those keys costs one more pass over
    the merged orders.
    """
    key = tuple(key or person_key(schema))
    fill = [c for c in schema.value_names if c not in key]
    if heavy_orders is None:
        p = people.select(*key, *[F.col(c).alias(f"_p_{c}") for c in fill])
        joined = orders.join(p, list(key), "left")
        return joined.select(
            *[(F.coalesce(F.col(c), F.col(f"_p_{c}")).alias(c) if c in fill else F.col(c)) for c in schema.names]
        )
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    heavy = (
        orders.filter(present).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > heavy_orders)
        .select(*key, F.ceil(F.col("_n") / F.lit(heavy_orders)).cast("int").alias("_salts"))
    )
    o = orders.join(F.broadcast(heavy), list(key), "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(schema.id_col), F.col("_salts")))
    )
    p = (
        people.select(*key, *[F.col(c).alias(f"_p_{c}") for c in fill])
        .join(F.broadcast(heavy), list(key), "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
            ),
        )
        .drop("_salts")
    )
    joined = o.join(p, [*key, "_salt"], "left")
    return joined.select(
        *[
            (F.coalesce(F.col(c), F.col(f"_p_{c}")).alias(c) if c in fill else F.col(c))
            for c in schema.names
        ]
    )


def require_identity(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Keep rows whose order ID and both names are non-null."""
    return df.dropna(how="any", subset=[schema.id_col, schema.first_col, schema.last_col])


def fill_missing(left: DataFrame, right: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Keys from both tables; per cell the left value unless it is null, else the right one."""
    l_ = left.select(*key, *[F.col(c).alias(f"_l_{c}") for c in columns])
    r_ = right.select(*key, *[F.col(c).alias(f"_r_{c}") for c in columns])
    joined = l_.join(r_, list(key), "full_outer")
    return joined.select(*key, *[F.coalesce(f"_l_{c}", f"_r_{c}").alias(c) for c in columns])
