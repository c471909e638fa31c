"""Key-matched upsert (a SQL ``MERGE`` with update and insert branches) as a DataFrame operator.

Semantics, for match key ``keys`` and update columns ``update_cols``:

* A target row whose keys all equal a source row's keys (plain ``=``: exact text, nulls never equal)
  takes that source row's update columns, nulls included, and ``stamp_col = run_ts``. Several equal
  target rows matched by one source row are all updated.
* A source row that matches no target row is appended, each repeat separately, with ``stamp_col``
  null (or ``run_ts`` when ``stamp_inserts``). A source row with a null key part never matches, so it
  is appended on every run.
* Target rows matched by no source row are returned unchanged. Nothing is deleted.
* A key that matches a target row and occurs more than once in the source is ambiguous and must fail
  the job before anything is written: :func:`repeated_matching_keys` finds such keys.

Text keys compare exactly unless a ``collation`` is given, such as :data:`ANY_CASE`; then Spark's rules for that
collation decide which keys are equal, and rows keep their own spelling.

Plan shape: rows with a null key part bypass the joins (hash partitioning would send them all to
one task, and they can never match). The rest takes two left joins on the keys, so that adaptive
execution can split a partition made large by one hot key on either side (it cannot split a full
outer join). Whether a row matched is read from a literal marker, never from
``coalesce(source, target)``, so an update to null stays null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.values import nan_to_null
from quotemill.operators.joins import BROADCAST_ROW_LIMIT

_S = "__source_row"
_K = "__key_"
_FIRST = "__first"
_LAST = "__last"

ANY_CASE = "UTF8_LCASE_RTRIM"
"""Collation under which text is equal whatever its case and trailing spaces, as in most relational databases."""


class RepeatedMatchingKeys(RuntimeError):
    """A key that matches the target occurs more than once in the source."""


def _all_keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for key in keys:
        cond = cond & F.col(key).isNotNull()
    return cond


def _under(rows: DataFrame, keys: Sequence[str], collation: str | None) -> tuple[DataFrame, list[str]]:
    """``rows`` with the columns that decide a match, and their names: the keys themselves without a collation."""
    if collation is None:
        return rows, list(keys)
    types = dict(rows.dtypes)
    decisive = {f"{_K}{k}": F.collate(F.col(k), collation) if types[k].startswith("string") else F.col(k) for k in keys}
    return rows.withColumns(decisive), list(decisive)


def repeated_keys(source: DataFrame, keys: Sequence[str], collation: str | None = None) -> DataFrame:
    """Keys (all parts non-null) that occur two or more times in ``source``, with ``n_rows``.

    Partial aggregation before the shuffle keeps a hot key to one row per partition. Under a collation the key columns have
    other names, and one spelling stands for all.
    """
    source, on = _under(source, keys, collation)
    return (
        source.where(_all_keys_present(keys))
        .groupBy(*on)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def repeated_matching_keys(target: DataFrame, source: DataFrame, keys: Sequence[str], collation: str | None = None) -> DataFrame:
    """Keys that occur two or more times in ``source`` and also in ``target`` (``keys`` + ``n_rows``).

    Only the repeated source keys are semi-joined to the key columns of the target.
    """
    target, on = _under(target, keys, collation)
    return repeated_keys(source, keys, collation).join(target.select(*on), on=on, how="left_semi")


def check_no_repeated_matching_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str], collation: str | None = None
) -> None:
    """Raise :class:`RepeatedMatchingKeys` when the upsert of ``source`` into ``target`` is ambiguous.

    The source alone is checked first; the target is scanned only when the source repeats a key. It is then reduced to the
    repeated keys before any shuffle, if these are few enough to send to every task.
    """
    repeated = repeated_keys(source, keys, collation)
    n_repeated = repeated.limit(BROADCAST_ROW_LIMIT + 1).count()
    if not n_repeated:
        return
    if n_repeated <= BROADCAST_ROW_LIMIT and collation is None:
        target = target.join(F.broadcast(repeated.select(*keys)), list(keys), "left_semi")
    found = repeated_matching_keys(target, source, keys, collation).drop("n_rows").limit(5).collect()
    if found:
        sample = ", ".join(str(tuple(r)) for r in found)
        raise RepeatedMatchingKeys(f"keys repeated in the source match the target: {sample}")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    run_ts: dt.datetime | Column | None,
    stamp_col: str = "created_at",
    stamp_inserts: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """The table that results from upserting ``source`` into ``target`` (columns of ``target``).

    ``run_ts`` stamps updated rows; ``None`` uses the session's local time. This function does not
    check for repeated matching keys; call :func:`check_no_repeated_matching_keys` before writing.

    Plan: matching target rows take the source's values through a left join from the target, and source
    rows without a match are appended through an anti join. Neither needs distinct keys, and adaptive
    execution can split a partition of either join that one hot key makes large.
    """
    keys = list(keys)
    update_cols = list(update_cols)
    columns = target.columns
    stamp = run_ts if isinstance(run_ts, Column) else (F.localtimestamp() if run_ts is None else F.lit(run_ts))
    stamp = stamp.cast("timestamp_ntz")
    stamp_type = dict(target.dtypes).get(stamp_col, "timestamp_ntz")
    src_cols = [c for c in source.columns if c in columns and c != stamp_col]

    keyed = _all_keys_present(keys)
    target_unkeyed = target.where(~keyed)
    source_unkeyed = source.where(~keyed)
    target_keyed, on = _under(target.where(keyed), keys, collation)
    source_keyed, _ = _under(source.where(keyed).select(*src_cols), keys, collation)
    matching = source_keyed.select(*on, *[F.col(c).alias(f"{_S}{c}") for c in update_cols], F.lit(True).alias(_S))
    new_rows = source_keyed.join(target_keyed.select(*on), on, "left_anti")

    joined = target_keyed.join(matching, on, "left")
    hit = F.col(_S).isNotNull()

    def merged(c: str) -> Column:
        if c == stamp_col:
            return F.when(hit, stamp).otherwise(F.col(c)).cast(stamp_type).alias(c)
        if c in update_cols:
            return F.when(hit, F.col(f"{_S}{c}")).otherwise(F.col(c)).alias(c)
        return F.col(c)

    updated = joined.select(*[merged(c) for c in columns])
    insert_stamp = stamp if stamp_inserts else None
    inserted = _conform(new_rows, target, stamp_col, insert_stamp)
    source_unkeyed = _conform(source_unkeyed, target, stamp_col, insert_stamp)
    return updated.unionByName(target_unkeyed).unionByName(inserted).unionByName(source_unkeyed)


def _latest(sources: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Per key without a null part the first ``order`` that has it, and the ``columns`` of the last."""
    last = F.max_by(F.struct(order, *columns), order)
    return sources.where(_all_keys_present(keys)).groupBy(*keys).agg(F.min(order).alias(_FIRST), last.alias(_LAST))


def upsert_in_order(
    target: DataFrame, sources: DataFrame, keys: Sequence[str], update_cols: Sequence[str], order: str, stamp_col: str = "created_at"
) -> DataFrame:
    """The table that results from upserting several sources one after another, in one pass over the target.

    ``sources`` holds the rows of all of them: ``order`` tells them apart, the lowest comes first, and ``stamp_col`` is what the
    source stamps updated rows with. No source may repeat a key that matches the rows before it.

    Every row with a key ends with the values of the last source that has the key. Rows with a new key are those of the first
    source that has it; only a later one stamps them.
    """
    keys, columns = list(keys), target.columns
    keyed = _all_keys_present(keys)
    latest = _latest(sources, keys, order, [stamp_col, *update_cols])

    def updated(rows: DataFrame, hit: Column) -> DataFrame:
        changing = {*update_cols, stamp_col}
        return rows.select(*[F.when(hit, F.col(_LAST)[c]).otherwise(F.col(c)).alias(c) if c in changing else F.col(c) for c in columns])

    no_stamp = F.lit(None).cast("timestamp_ntz")
    matched = updated(target.where(keyed).join(latest, keys, "left"), F.col(_LAST).isNotNull())
    new_keys = latest.join(target.where(keyed).select(*keys), keys, "left_anti")
    inserted = sources.where(keyed).join(new_keys, keys).where(F.col(order) == F.col(_FIRST)).withColumn(stamp_col, no_stamp)
    inserted = updated(inserted, F.col(_LAST)[order] > F.col(_FIRST))
    unkeyed = sources.where(~keyed).withColumn(stamp_col, no_stamp).select(*columns)
    return matched.unionByName(target.where(~keyed)).unionByName(inserted).unionByName(unkeyed)


def changes_in_order(target: DataFrame, sources: DataFrame, keys: Sequence[str], update_cols: Sequence[str], order: str) -> DataFrame:
    """Rows to which :func:`upsert_in_order` gives another value, for each source: ``order``, ``keys``, ``old_`` and ``new_`` columns.

    Values compare exactly. NaN counts as null, and null equals null. A result per updated row, so equal rows give
    equal results; rows that a source only stamps, and those it inserts, are left out.
    """
    keys = list(keys)
    keyed = _all_keys_present(keys)
    plain = lambda rows, *others: rows.where(keyed).select(*keys, *others, *[nan_to_null(F.col(c)).alias(c) for c in update_cols])
    sources, target = plain(sources, order), plain(target)
    firsts = sources.groupBy(*keys).agg(F.min(order).alias(_FIRST))
    new_keys = firsts.join(target.select(*keys), keys, "left_anti")
    inserted = sources.join(new_keys, keys).where(F.col(order) == F.col(_FIRST)).select(*keys, _FIRST, *update_cols)
    rows = target.join(firsts.select(*keys), keys, "left_semi").withColumn(_FIRST, F.lit(None).cast("long")).unionByName(inserted)
    # Where a source repeats a key, it inserts the key, so of the row before only the next source's own place matters.
    before = Window.partitionBy(*keys).orderBy(order)
    new = F.struct(order, *update_cols)
    steps = sources.select(*keys, new.alias("new"), F.lag(new).over(before).alias("before"), order)
    both = rows.join(steps, keys).where(F.col(_FIRST).isNull() | (F.col(order) > F.col(_FIRST)))
    own = F.col("before").isNull() | F.coalesce(F.col("before")[order] == F.col(_FIRST), F.lit(False))
    old = {c: F.when(own, F.col(c)).otherwise(F.col("before")[c]) for c in update_cols}
    differs = F.lit(False)
    for c in update_cols:
        differs = differs | ~old[c].eqNullSafe(F.col("new")[c])
    return both.where(differs).select(
        order, *keys, *[old[c].alias(f"old_{c}") for c in update_cols], *[F.col("new")[c].alias(f"new_{c}") for c in update_cols]
    )


def _conform(source: DataFrame, target: DataFrame, stamp_col: str, stamp: Column | None) -> DataFrame:
    """Source rows shaped as target rows: missing columns null, the stamp column set to ``stamp``."""
    types = dict(target.dtypes)
    cols = []
    for c in target.columns:
        if c == stamp_col:
            cols.append((stamp if stamp is not None else F.lit(None)).cast(types[c]).alias(c))
        elif c in source.columns:
            cols.append(F.col(c).cast(types[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(types[c]).alias(c))
    return source.select(*cols)


def change_counts(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row describing what the upsert would do.

    Columns: source_rows, matched_source_rows, inserted_rows, updated_target_rows,
    unchanged_target_rows, target_rows, would_fail. Each side is first reduced to ``(key, count)``
    (partial aggregation before the shuffle), so the full outer join compares distinct keys, not rows;
    rows with a null key part only add to the totals.
    """
    keys = list(keys)
    keyed = _all_keys_present(keys)
    t_keys = target.where(keyed).groupBy(*keys).agg(F.count(F.lit(1)).alias("t_n"))
    s_keys = source.where(keyed).groupBy(*keys).agg(F.count(F.lit(1)).alias("s_n"))
    zero = F.lit(0).cast("bigint")
    per_key = t_keys.join(s_keys, on=keys, how="full_outer").select(
        F.coalesce(F.col("t_n"), zero).alias("t_rows"),
        F.coalesce(F.col("s_n"), zero).alias("s_rows"),
        F.when(F.col("t_n").isNotNull(), F.coalesce(F.col("s_n"), zero)).otherwise(zero).alias("matched_s"),
        F.when(F.col("s_n").isNotNull(), F.coalesce(F.col("t_n"), zero)).otherwise(zero).alias("updated_t"),
        (F.col("t_n").isNotNull() & (F.coalesce(F.col("s_n"), zero) > 1)).alias("fails"),
    )
    unkeyed_t = target.where(~keyed).select(
        F.lit(1).cast("bigint").alias("t_rows"), zero.alias("s_rows"), zero.alias("matched_s"),
        zero.alias("updated_t"), F.lit(False).alias("fails"),
    )
    unkeyed_s = source.where(~keyed).select(
        zero.alias("t_rows"), F.lit(1).cast("bigint").alias("s_rows"), zero.alias("matched_s"),
        zero.alias("updated_t"), F.lit(False).alias("fails"),
    )
    totals = per_key.unionByName(unkeyed_t).unionByName(unkeyed_s).agg(
        F.coalesce(F.sum("s_rows"), zero).alias("source_rows"),
        F.coalesce(F.sum("matched_s"), zero).alias("matched_source_rows"),
        F.coalesce(F.sum("updated_t"), zero).alias("updated_target_rows"),
        F.coalesce(F.sum("t_rows"), zero).alias("target_rows"),
        F.coalesce(F.max("fails"), F.lit(False)).alias("would_fail"),
    )
    return totals.select(
        "source_rows",
        "matched_source_rows",
        (F.col("source_rows") - F.col("matched_source_rows")).alias("inserted_rows"),
        "updated_target_rows",
        (F.col("target_rows") - F.col("updated_target_rows")).alias("unchanged_target_rows"),
        "target_rows",
        "would_fail",
    )
