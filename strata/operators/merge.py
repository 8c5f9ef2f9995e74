"""Change-aware merges into keyed and snapshot tables.

Plain parquet tables have no MERGE, so every operator here takes the current
table as a DataFrame and returns its next state; :mod:`strata.sources.catalog`
writes that state to a new folder and repoints the table only after the
write succeeded.

Each merge is one join between the target and the (deduplicated) batch. The
target is never sorted or windowed as a whole: windows run over the batch
only, which is the small side of an incremental load.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.schema import product_of_table, standardize_raw, sync_columns, tag_source


@dataclass(frozen=True)
class Stamps:
    """Names of the columns a merge stamps: change status, insert and update time."""

    status: str = "change_status"
    inserted: str = "ingestion_dtc"
    updated: str = "update_dtc"

    @property
    def names(self) -> tuple[str, str, str]:
        return (self.status, self.inserted, self.updated)


# Stamps of transformed tables and of bronze tables.
TRANSFORMED_STAMPS = Stamps()
BRONZE_STAMPS = Stamps("raw_changestatus", "raw_ingestiondtc", "raw_updatedtc")

# Types whose NULL equals zero in the blank-aware comparison, as Spark spells them.
_ZERO_BLANK = (T.IntegerType, T.FloatType, T.DoubleType)


def _blank(dtype: T.DataType) -> Column | None:
    """The value NULL is taken to equal for ``dtype`` in the blank-aware comparison."""
    if isinstance(dtype, _ZERO_BLANK):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.DecimalType) and (dtype.precision, dtype.scale) == (38, 18):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.BinaryType):
        return F.lit(bytearray()).cast("binary")
    return None


def values_equal(a: Column, b: Column, dtype: T.DataType, blank_aware: bool = True) -> Column:
    """Null-safe equality; with ``blank_aware``, NULL also equals the type's blank.

    Blanks: 0 for int, float, double and decimal(38,18); '' for strings; false
    for booleans; empty bytes for binary. Every other type (bigint, other
    decimals, dates, timestamps) compares null-safely. Maps compare as sorted
    entries because Spark cannot compare maps directly.
    """
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(a)).eqNullSafe(F.array_sort(F.map_entries(b)))
    blank = _blank(dtype) if blank_aware else None
    if blank is None:
        return a.eqNullSafe(b)
    return F.coalesce(a, blank).eqNullSafe(F.coalesce(b, blank))


def _differs(left: str, right: str, columns: list[str], types: dict[str, T.DataType], blank_aware: bool) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~values_equal(F.col(f"{left}.`{c}`"), F.col(f"{right}.`{c}`"), types[c], blank_aware)
    return cond


def _key_condition(left: str, right: str, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.`{k}`") == F.col(f"{right}.`{k}`")
        cond = c if cond is None else cond & c
    return cond


def dedupe_latest(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by`` (use descending orders for "latest")."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def detect_changes(
    source: DataFrame,
    target: DataFrame,
    keys: list[str],
    ignore: tuple[str, ...] = (),
    blank_aware: bool = True,
    out: str = "change",
) -> DataFrame:
    """Class every source row as 'insert', 'update' or 'unchanged' against a keyed target.

    Keys join with '=' so NULL keys are always inserts. Columns shared by both
    sides, other than keys and ``ignore``, are compared with
    :func:`values_equal`.
    """
    types = {f.name: f.dataType for f in source.schema.fields}
    compared = [c for c in source.columns if c not in keys and c not in ignore and c in target.columns]
    tgt = target.select(*keys, *compared).withColumn("__present", F.lit(True))
    joined = source.alias("s").join(tgt.alias("t"), _key_condition("s", "t", keys), "left")
    change = (
        F.when(F.col("t.__present").isNull(), F.lit("insert"))
        .when(_differs("s", "t", compared, types, blank_aware), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select("s.*", change.alias(out))


def upsert(
    source: DataFrame,
    target: DataFrame | None,
    keys: list[str],
    now: _dt.datetime,
    ignore: tuple[str, ...] = (),
    update_add: dict[str, Column] | None = None,
    insert_add: dict[str, Column] | None = None,
    stamps: Stamps | None = TRANSFORMED_STAMPS,
    blank_aware: bool = True,
    null_keys: str = "reject",
    order_by: list[Column] | None = None,
    check_unique: bool = True,
    generated: dict[str, Column] | None = None,
) -> DataFrame:
    """Type-1 upsert: update changed rows, insert new keys, never delete.

    With ``order_by`` the first source row per key under that order counts
    (pass descending orders to keep the latest); without it the source must
    hold one row per key, which ``check_unique`` verifies with one aggregate
    over the source before anything is written. Column
    roles follow the table in the module docs: keys are kept; ``ignore``
    columns are not compared and keep the target's value on update; columns in
    ``update_add``/``insert_add`` take their expression on update/insert.
    Source columns the target lacks are appended; target columns the source
    lacks are kept on update and NULL on insert. ``stamps`` names the status,
    insert-time and update-time columns (None for none). With
    ``null_keys='reject'`` source rows with a NULL key are dropped; with
    ``'insert'`` they are inserted, as a plain '=' merge would.
    ``generated`` columns are never compared or copied; their expressions
    (over the merged row) are evaluated after the merge.
    """
    update_add = update_add or {}
    insert_add = insert_add or {}
    generated = generated or {}
    stamp_names = stamps.names if stamps else ()
    src = source.drop(*[c for c in generated if c in source.columns])
    if null_keys == "reject":
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    if order_by:
        src = dedupe_latest(src, keys, order_by)
    elif check_unique:
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        repeated = src.where(present).groupBy(*keys).count()
        if repeated.where(F.col("count") > 1).limit(1).count():
            raise ValueError(f"source holds several rows for some keys {keys}; pass order_by to choose one")
    now_lit = F.lit(now).cast("timestamp")
    if target is None:
        cols = [F.col(f"`{c}`") for c in src.columns if c not in stamp_names]
        extra = {**{c: F.lit(None) for c in update_add if c not in insert_add}, **insert_add}
        out = src.select(*cols, *[e.alias(c) for c, e in extra.items() if c not in src.columns])
        if stamps:
            out = out.withColumns(
                {stamps.status: F.lit("I"), stamps.inserted: now_lit, stamps.updated: F.lit(None).cast("timestamp")}
            )
        return out.withColumns(generated) if generated else out

    types = {f.name: f.dataType for f in src.schema.fields}
    managed = set(keys) | set(ignore) | set(update_add) | set(insert_add) | set(stamp_names) | set(generated)
    compared = [c for c in src.columns if c not in managed and c in target.columns]
    s = src.withColumn("__s", F.lit(True)).alias("s")
    t = target.withColumn("__t", F.lit(True)).alias("t")
    j = t.join(s, _key_condition("t", "s", keys), "full_outer")
    is_insert = F.col("t.__t").isNull()
    is_update = F.col("t.__t").isNotNull() & F.col("s.__s").isNotNull() & _differs(
        "s", "t", compared, types, blank_aware
    )
    cols: list[Column] = []
    for f in target.schema.fields:
        c = f.name
        tc, sc = F.col(f"t.`{c}`"), F.col(f"s.`{c}`") if c in src.columns else F.lit(None).cast(f.dataType)
        if c in keys:
            v = F.coalesce(tc, sc) if c in src.columns else tc
        elif stamps and c == stamps.status:
            v = F.when(is_insert, F.lit("I")).when(is_update, F.lit("U")).otherwise(tc)
        elif stamps and c == stamps.inserted:
            v = F.when(is_insert, now_lit).otherwise(tc)
        elif stamps and c == stamps.updated:
            v = F.when(is_insert, F.lit(None).cast("timestamp")).when(is_update, now_lit).otherwise(tc)
        elif c in update_add or c in insert_add:
            on_ins = insert_add.get(c, F.lit(None))
            v = F.when(is_insert, on_ins)
            v = v.when(is_update, update_add[c]) if c in update_add else v
            v = v.otherwise(tc)
        elif c in ignore:
            v = F.when(is_insert, sc).otherwise(tc)
        elif c in src.columns:
            v = F.when(is_insert | is_update, sc).otherwise(tc)
        else:
            v = F.when(is_insert, F.lit(None)).otherwise(tc)
        cols.append(v.cast(f.dataType).alias(c))
    for c in src.columns:
        if c not in target.columns and c not in stamp_names:
            cols.append(F.when(is_insert | is_update, F.col(f"s.`{c}`")).alias(c))
    merged = j.select(*cols)
    return merged.withColumns(generated) if generated else merged


def upsert_versions(
    batch: DataFrame,
    target: DataFrame | None,
    keys: list[str],
    version_order: list[str],
    now: _dt.datetime,
    carried: tuple[str, ...] = ("raw_filename", "raw_fileloaddate"),
    kept: tuple[str, ...] = ("raw_pk",),
    stamps: Stamps = BRONZE_STAMPS,
    blank_aware: bool = False,
) -> DataFrame:
    """Apply many versions of each key (one per landed file) in one merge.

    The result equals upserting the files one after another in
    ``version_order``: every key ends with the values of its last version;
    ``carried`` columns (file name and load date) come from the version that
    last changed the values; ``kept`` columns and the insert time come from
    the version that inserted the key; the status is 'U' once the values
    changed after the insert. Equal values resent by a later file change
    nothing, nor do versions before the one the stored row came from: those
    are left out first, so a file loaded again never brings old values back.
    ``batch`` must hold at most one row per key and version, and no NULL keys.

    Only the batch is windowed; the target takes part in two joins on its keys.
    """
    stamp_names = stamps.names
    if target is not None and all(c in target.columns for c in version_order):
        stored = target.select(*[F.col(f"`{k}`") for k in keys], F.struct(*[F.col(c).cast(batch.schema[c].dataType).alias(c) for c in version_order]).alias("__stored"))
        since = F.coalesce(F.struct(*version_order) >= F.col("__stored"), F.lit(True))
        batch = batch.join(stored, keys, "left").where(since).drop("__stored")
    value_cols = [
        c for c in batch.columns if c not in keys and c not in carried and c not in kept and c not in stamp_names
    ]
    types = {f.name: f.dataType for f in batch.schema.fields}
    w = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in version_order])
    prev_equal = F.lit(True)
    for c in value_cols:
        prev_equal = prev_equal & values_equal(F.col(f"`{c}`"), F.lag(F.col(f"`{c}`")).over(w), types[c], blank_aware)
    rn = F.row_number().over(w)
    marked = batch.withColumns({"__rn": rn, "__chg": F.when(rn == 1, F.lit(False)).otherwise(~prev_equal)})
    ordering = F.struct(*[F.col(c) for c in version_order])
    value_struct = F.struct(*[F.col(f"`{c}`") for c in value_cols])
    carried_struct = F.struct(*[F.col(f"`{c}`") for c in carried])
    kept_struct = F.struct(*[F.col(f"`{c}`") for c in kept])
    collapsed = marked.groupBy(*keys).agg(
        F.min_by(value_struct, ordering).alias("__first"),
        F.max_by(value_struct, ordering).alias("__last"),
        F.min_by(carried_struct, ordering).alias("__first_carried"),
        F.max_by(F.when(F.col("__chg"), carried_struct), F.when(F.col("__chg"), ordering)).alias("__change_carried"),
        F.min_by(kept_struct, ordering).alias("__first_kept"),
        F.max(F.col("__chg")).alias("__changed_within"),
    )
    now_lit = F.lit(now).cast("timestamp")
    null_ts = F.lit(None).cast("timestamp")

    def from_struct(name: str, cols) -> list[Column]:
        return [F.col(f"{name}.`{c}`").alias(c) for c in cols]

    if target is None:
        last_carried = F.coalesce(F.col("__change_carried"), F.col("__first_carried"))
        out = collapsed.select(
            *keys,
            *from_struct("__last", value_cols),
            *[F.col(f"__first_kept.`{c}`").alias(c) for c in kept],
            *[last_carried.getField(c).alias(c) for c in carried],
            F.when(F.col("__changed_within"), F.lit("U")).otherwise(F.lit("I")).alias(stamps.status),
            now_lit.alias(stamps.inserted),
            F.when(F.col("__changed_within"), now_lit).otherwise(null_ts).alias(stamps.updated),
        )
        return out

    tgt = target.withColumn("__t", F.lit(True)).alias("t")
    b = collapsed.withColumn("__b", F.lit(True)).alias("b")
    j = tgt.join(b, _key_condition("t", "b", keys), "full_outer")
    has_t = F.col("t.__t").isNotNull()
    has_b = F.col("b.__b").isNotNull()
    first_differs = F.lit(False)
    for c in value_cols:
        if c in target.columns:
            first_differs = first_differs | ~values_equal(
                F.col(f"t.`{c}`"), F.col(f"b.__first.`{c}`"), types[c], blank_aware
            )
    changed_within = F.coalesce(F.col("b.__changed_within"), F.lit(False))
    is_insert = ~has_t & has_b
    is_update = has_t & has_b & (first_differs | changed_within)
    # The version that last changed the values: a change inside the batch, or
    # else the batch's first version when it differs from the target.
    change_carried = F.coalesce(F.col("b.__change_carried"), F.col("b.__first_carried"))
    cols: list[Column] = []
    out_names = list(target.columns) + [
        c for c in [*keys, *value_cols, *kept, *carried, *stamp_names] if c not in target.columns
    ]
    for c in out_names:
        tc = F.col(f"t.`{c}`") if c in target.columns else F.lit(None)
        if c in keys:
            v = F.coalesce(F.col(f"t.`{c}`"), F.col(f"b.`{c}`"))
        elif c in value_cols:
            v = F.when(is_insert | is_update, F.col(f"b.__last.`{c}`")).otherwise(tc)
        elif c in carried:
            v = F.when(is_insert | is_update, change_carried.getField(c)).otherwise(tc)
        elif c in kept:
            v = F.when(is_insert, F.col(f"b.__first_kept.`{c}`")).otherwise(tc)
        elif c == stamps.status:
            v = (
                F.when(is_insert, F.when(changed_within, F.lit("U")).otherwise(F.lit("I")))
                .when(is_update, F.lit("U"))
                .otherwise(tc)
            )
        elif c == stamps.inserted:
            v = F.when(is_insert, now_lit).otherwise(tc)
        elif c == stamps.updated:
            v = F.when(is_insert, F.when(changed_within, now_lit).otherwise(null_ts)).when(is_update, now_lit).otherwise(tc)
        else:
            v = tc
        dtype = target.schema[c].dataType if c in target.columns else None
        cols.append((v.cast(dtype) if dtype is not None else v).alias(c))
    return j.select(*cols)


def replace_file_rows(target: DataFrame, batch: DataFrame, file_column: str = "raw_filename") -> DataFrame:
    """Snapshot replacement: drop the target's rows of every file in the batch,
    then append the batch padded to the target's columns.

    Applying the same batch twice gives the same table. The join
    needs only the batch's file list, one row per file.
    """
    files = batch.select(file_column).distinct()
    kept = target.join(files, file_column, "left_anti").select(*[f"`{c}`" for c in target.columns])
    padded = sync_columns(batch, target.schema, audit=())
    padded = padded.select(*[F.col(f"`{c}`").cast(target.schema[c].dataType).alias(c) for c in target.columns])
    return kept.unionByName(padded)


def delete_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Keep only target rows whose key appears in the source (NULL keys never match)."""
    return target.join(source.select(*keys).distinct(), keys, "left_semi")


def mirror_table(
    source: DataFrame,
    target: DataFrame | None,
    keys: list[str],
    now: _dt.datetime,
    stamps: Stamps = TRANSFORMED_STAMPS,
    blank_aware: bool = True,
    uncompared: tuple[str, ...] = ("raw_table_id",),
    widen: bool = True,
) -> DataFrame:
    """Make ``target`` mirror ``source``: upsert by key with stamps, then drop
    keys gone from the source, fused into one left join from the source's
    non-NULL keys.

    ``source`` is already in transformed shape (see :func:`mirror_bronze`).
    ``uncompared`` columns (the pointer to the bronze row, which every load
    renews) never make a row count as changed; they take the source's value
    when the row is inserted or updated and keep the target's otherwise.
    An existing target keeps its columns: one that the source lacks counts as
    NULL there, so a stored value in it is a change. Source columns that the
    target lacks are added, or ignored without ``widen``. Names are compared
    ignoring case.
    """
    src = source
    if target is not None:
        spelled = {c.lower(): c for c in target.columns}
        src = source.toDF(*[spelled.get(c.lower(), c) for c in source.columns])
        added = [c for c in src.columns if c not in target.columns] if widen else []
        schema = T.StructType([*target.schema.fields, *(src.schema[c] for c in added)])
        src = sync_columns(src, schema, audit=(*stamps.names, *uncompared))
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    now_lit = F.lit(now).cast("timestamp")
    if target is None:
        return src.withColumns(
            {stamps.status: F.lit("I"), stamps.inserted: now_lit, stamps.updated: F.lit(None).cast("timestamp")}
        )
    types = {f.name: f.dataType for f in src.schema.fields}
    compared = [
        c for c in src.columns
        if c not in keys and c not in stamps.names and c not in uncompared and c in target.columns
    ]
    t = target.withColumn("__t", F.lit(True)).alias("t")
    j = src.alias("s").join(t, _key_condition("s", "t", keys), "left")
    has_t = F.col("t.__t").isNotNull()
    is_update = has_t & _differs("s", "t", compared, types, blank_aware)
    cols = []
    for c in src.columns:
        if c in stamps.names:
            continue
        if c in uncompared and c in target.columns:
            cols.append(F.when(~has_t | is_update, F.col(f"s.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c))
        else:
            cols.append(F.col(f"s.`{c}`").alias(c))
    here = {c.lower() for c in [*src.columns, *stamps.names]}
    cols += [F.lit(None).cast(f.dataType).alias(f.name) for f in target.schema.fields if f.name.lower() not in here]
    cols += [
        F.when(~has_t, F.lit("I")).when(is_update, F.lit("U")).otherwise(F.col(f"t.`{stamps.status}`")).alias(stamps.status),
        F.when(~has_t, now_lit).otherwise(F.col(f"t.`{stamps.inserted}`")).alias(stamps.inserted),
        F.when(~has_t, F.lit(None).cast("timestamp"))
        .when(is_update, now_lit)
        .otherwise(F.col(f"t.`{stamps.updated}`"))
        .alias(stamps.updated),
    ]
    return j.select(*cols)


def mirror_bronze(
    bronze: DataFrame,
    target: DataFrame | None,
    now: _dt.datetime,
    keys: tuple[str, ...] = ("id",),
    renames: dict[str, str] | None = None,
    add_columns: dict[str, Column] | None = None,
) -> DataFrame:
    """Standardise a bronze table (see :func:`standardize_raw`) and mirror it into ``target``."""
    src = standardize_raw(bronze, renames)
    if add_columns:
        src = src.withColumns(add_columns)
    return mirror_table(src, target, list(keys), now)


def mirror_multi_source(
    sources: dict[str, DataFrame | None],
    target: DataFrame | None,
    now: _dt.datetime,
    keys: tuple[str, ...] = ("id", "healthcare_product_name"),
    product_column: str = "healthcare_product_name",
    renames: dict[str, str] | None = None,
    drop_temporal: bool = True,
    widen: bool = True,
) -> DataFrame:
    """Mirror per-product bronze tables into one table keyed by id and product.

    Each source is tagged with the product its table name starts with; keys
    are deleted only within the products supplied, so omitting a source never
    deletes that product's rows. Calling with no source is an error.
    """
    tagged = [
        tag_source(df, name, renames, drop_temporal, product_column) for name, df in sources.items() if df is not None
    ]
    if not tagged:
        raise ValueError("mirror_multi_source needs at least one source")
    union = tagged[0]
    for df in tagged[1:]:
        union = union.unionByName(df, allowMissingColumns=True)
    if target is None:
        return mirror_table(union, None, list(keys), now)
    products = [product_of_table(name) for name, df in sources.items() if df is not None]
    in_scope = F.col(product_column).isin(products)
    mirrored = mirror_table(union, target.where(in_scope), list(keys), now, widen=widen)
    untouched = target.where(~in_scope | F.col(product_column).isNull())
    return mirrored.unionByName(untouched, allowMissingColumns=True)
