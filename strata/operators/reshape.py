"""Row selection, keys, unions, distinct values, grouped measures and joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.values import hashed_key


def keep_best_row(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column],
    drop_null_keys: bool = True,
) -> DataFrame:
    """One row per key: the first row under ``order_by``.

    ``order_by`` should be a total order (end with a unique column) so the
    result repeats. Spark plans ``row_number() == 1`` as a window group limit
    that keeps one row per key before the shuffle, so a hot key is cut down on
    the map side.
    """
    data = df
    if drop_null_keys:
        for k in keys:
            data = data.where(F.col(k).isNotNull())
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return data.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def fill_missing_ids(
    df: DataFrame,
    id_column: str,
    parts: list[str],
    order_by: list[Column],
    out: str = "visit_form_id",
) -> DataFrame:
    """Keep existing ids; give the rest the MD5 of their key parts and ordinal.

    The ordinal is the row's 1-based position under ``order_by`` among all
    rows sharing the key parts (rows that already have an id count too); see
    :func:`group_ordinal` for how a hot key group is split. Any NULL part gives
    NULL.
    """
    numbered = group_ordinal(df, parts, order_by, out="__n")
    filled = F.coalesce(F.col(id_column), hashed_key([*parts, F.col("__n").cast("string")]))
    return numbered.withColumn(out, filled).drop("__n")


def union_sources(*frames: DataFrame | None) -> DataFrame:
    """Bag union by column name; columns a source lacks read NULL; None is skipped."""
    present = [f for f in frames if f is not None]
    if not present:
        raise ValueError("union_sources needs at least one source")
    out = present[0]
    for f in present[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of ``columns`` (NULL is a value)."""
    return df.select(*columns).distinct()


def count_distinct_grain(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of ``columns``, counted two ways in one pass.

    ``skip_nulls`` ignores combinations with any NULL (``count(DISTINCT a, b)``);
    ``keep_nulls`` treats NULL as a value (``count(DISTINCT (a, b))``). The
    distinct step is pre-aggregated on the map side.
    """
    combos = df.select(*columns).distinct()
    all_present = None
    for c in columns:
        cond = F.col(c).isNotNull()
        all_present = cond if all_present is None else all_present & cond
    return combos.agg(
        F.count(F.when(all_present, 1)).alias("skip_nulls"),
        F.count(F.lit(1)).alias("keep_nulls"),
    )


def rate_per_group(
    df: DataFrame,
    key: str = "pump_id",
    start: str = "start_time",
    end: str = "end_time",
    quantity: str = "litres_pumped",
) -> DataFrame:
    """Per key: total span seconds, total quantity and quantity per second.

    Spans keep fractions and sign; a NULL end adds nothing. The ratio is NULL
    when the seconds are 0 or NULL or the quantity is NULL.
    """
    seconds = (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1_000_000.0)
    agg = df.groupBy(key).agg(
        F.sum(seconds).alias("total_seconds"),
        F.sum(F.col(quantity).cast("double")).alias("total_litres"),
    )
    rate = F.when(F.col("total_seconds") != 0, F.col("total_litres") / F.col("total_seconds"))
    return agg.withColumn("litres_per_second", rate)


def join_header_detail(
    header: DataFrame,
    detail: DataFrame,
    key_pairs: list[tuple[str, str]],
    how: str = "inner",
) -> DataFrame:
    """Join on composite keys named differently on each side (``header_col, detail_col``)."""
    h = header.alias("h")
    d = detail.alias("d")
    cond = None
    for hk, dk in key_pairs:
        c = F.col(f"h.{hk}") == F.col(f"d.{dk}")
        cond = c if cond is None else cond & c
    return h.join(d, cond, how)


def pivot_values(
    df: DataFrame,
    keys: list[str],
    label: str,
    value: str,
    labels: list[str],
    agg: str = "max",
) -> DataFrame:
    """One column per label under the key columns.

    The label list is required: without it Spark must collect the distinct
    labels first, and a missing label would silently drop a column.
    """
    fn = {"max": F.max, "first": F.first, "min": F.min}[agg]
    return df.groupBy(*keys).pivot(label, labels).agg(fn(value))


def pivot_outcomes(
    results: DataFrame,
    outcomes: DataFrame,
    labels: DataFrame,
    test_name: str,
    flag_columns: tuple[str, ...] = ("test_completion", "test_performance", "test_integrity"),
) -> DataFrame:
    """One row per result header of ``test_name`` with one column per outcome label.

    Results join their outcome values on (assessment, product) and the values
    their labels on (outcome id, product). Labels are snake-cased and cleaned
    before pivoting, so spellings of one label ('TestCompletion', 'Test
    Completion') share a column; each column holds the greatest value. 0/1
    flag columns are rendered as No/Yes. The label list comes from the small
    label table, so the pivot needs no extra pass over the facts.
    """
    from strata.functions.names import sanitize_label, snake_case_label
    from strata.functions.values import yes_no

    named = labels.select(
        F.col("id").alias("__oid"),
        F.col("healthcare_product_name").alias("__lp"),
        sanitize_label(snake_case_label("description")).alias("__label"),
    )
    label_list = sorted({r["__label"] for r in named.select("__label").distinct().collect() if r["__label"]})
    header = results.where(F.col("test") == test_name).select(
        "result_base_pk", "raw_table_id", "healthcare_product_name", "assessment_id"
    )
    values = header.join(
        outcomes.select("assessment_test_id", "outcome_id", "value", F.col("healthcare_product_name").alias("__op")),
        (F.col("assessment_id") == F.col("assessment_test_id")) & (F.col("healthcare_product_name") == F.col("__op")),
        "inner",
    )
    values = values.join(
        named,
        (F.col("outcome_id") == F.col("__oid")) & (F.col("healthcare_product_name") == F.col("__lp")),
        "inner",
    )
    wide = values.groupBy("result_base_pk", "raw_table_id", "healthcare_product_name").pivot("__label", label_list).agg(
        F.max("value")
    )
    return wide.withColumns({c: yes_no(c) for c in flag_columns if c in wide.columns})


def pivot_latest_answers(
    answers: DataFrame,
    form_contains: str,
    instance: dict[str, Column],
    question: str = "QSTESTCD",
    answer: str = "QSORRES",
    newest_first: list[Column] | None = None,
) -> DataFrame:
    """One row per form instance with one column per question holding its newest answer.

    Rows of forms whose name contains ``form_contains`` (case-sensitive) are
    reduced to the newest row per (instance, question) with a total order,
    then pivoted on the cleaned, lower-cased question with an explicit value
    list (cleaned names that collide raise an error).
    """
    from strata.functions.names import check_unique, sanitize_label

    newest_first = newest_first or [
        F.col("raw_fileloaddate").desc(), F.col("raw_ingestiondtc").desc(), F.col("raw_pk").asc()
    ]
    rows = answers.where(F.col("FORMNM").contains(form_contains) & F.col(question).isNotNull())
    rows = rows.withColumns(instance).withColumn("__q", sanitize_label(F.lower(F.col(question))))
    keys = list(instance)
    best = keep_best_row(rows, [*keys, "__q"], newest_first, drop_null_keys=False)
    pairs = rows.select(question, "__q").distinct().collect()
    cleaned = sorted({r["__q"] for r in pairs})
    check_unique([str(x) for x in cleaned], "question")
    if len(cleaned) != len({str(r[question]).lower() for r in pairs}):
        raise ValueError("question codes collide after cleaning")
    return best.groupBy(*keys).pivot("__q", cleaned).agg(F.first(answer))


def group_ordinal(df: DataFrame, parts: list[str], order_by: list[Column], out: str = "__n", partitions: int | None = None) -> DataFrame:
    """Add ``out``: each row's 1-based position under ``order_by`` (a total
    order) among the rows sharing ``parts``.

    Rows are range-partitioned on (parts, order), so a group of any size is
    spread over as many ranges as it fills. Rows are numbered within their
    range, and a group that goes on from earlier ranges gets their counts added.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cached so that both uses below see the same ranges.
    ranged = df.repartitionByRange(n, *[F.col(p) for p in parts], *order_by).withColumn("__range", F.spark_partition_id()).cache()
    earlier = Window.partitionBy(*parts).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*parts, "__range").agg(F.count(F.lit(1)).alias("__count")).withColumn("__earlier", F.sum("__count").over(earlier))
    # At most one group of a range goes on from earlier ones, so this has a row per range at most.
    offsets = counts.where("__earlier > 0").select(F.col("__range").alias("__of"), "__earlier", *[F.col(p).alias(f"__of_{i}") for i, p in enumerate(parts)])
    same = F.col("__range") == F.col("__of")
    for i, p in enumerate(parts):
        same = same & F.col(p).eqNullSafe(F.col(f"__of_{i}"))
    number = F.row_number().over(Window.partitionBy("__range", *parts).orderBy(*order_by))
    joined = ranged.withColumn("__local", number).join(F.broadcast(offsets), same, "left")
    return joined.withColumn(out, F.col("__local").cast("long") + F.coalesce("__earlier", F.lit(0))).select(*df.columns, out)
