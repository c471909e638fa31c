"""A Parquet table laid out by calendar month, whose rewrites are all or nothing.

Spark cannot ``MERGE`` into a Parquet table, and overwriting a Parquet path that the same job reads
deletes the input before it is read. This table therefore never overwrites: each commit writes the
rewritten months to a fresh folder (``data/<id>/month=<yyyy-MM>/``, partitioned by month with
``partitionBy``) and then appends one small JSON file to the commit log (``_log/``) that points those
months at the new folder. One data folder may be published in several commits, one month at a time.
Readers list the log, take the newest folder of each month and read only those folders.

* A job that fails or is stopped before its log file lands leaves the table exactly as it was: the
  half-written folder is never referenced. That one file is the commit, so a commit is all or nothing.
* A rewrite covers only the months its source touches; other months are not read or written.
* Rows can also be added as *upserts* beside the months (:meth:`MonthTable.write_upserts`). Readers merge them in, all in
  one pass, until the next rewrite of their month takes them in. Many small changes then cost no rewrite each.
* Commits can carry tags (``load:<run>``, ``batch:<id>``) so a restarted job can tell what has
  already been committed and skip it.
* The table may start from a *base*: any existing Parquet table of the same columns, read in place.
  Months that a commit has rewritten are taken from the commit, the others from the base.
* Earlier states stay readable (:meth:`MonthTable.branch`) until their copies are removed
  (:meth:`MonthTable.remove_old_copies`).

The log holds one row per rewritten month per commit, so it stays small (months x commits) and is
read on the driver; data rows never are. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = "month"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
FROM_BASE = "base"
"""In place of a folder: the month is again as in the base."""
UPSERT = "upsert"
ORDER = "upsert_order"
"""Column of added upserts: the version whose commit adds the row. Later ones decide."""
MERGED = "merged-upserts"
"""Tag of commits that only take upserts into their months."""

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("tag", T.StringType()),
    ]
)


class MonthTable:
    """A month-laid-out Parquet table at ``root`` with columns ``schema``.

    ``month_of`` maps the table's columns to the month text (``yyyy-MM``, or null) that decides a
    row's folder; it must depend only on match-key columns, so that an upsert never moves a row
    between months. ``month_range``, when given, states a run of months as a plain comparison on a stored
    column (a date or text range) that Parquet can use to skip row groups of the base table. ``merge`` gives the rows that
    result from this table, stored rows of it and the upserts beside them; it must never remove a row or change a match key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        month_of: Callable[[], Column],
        base: str | None = None,
        month_range: Callable[[str | None, str | None], Column] | None = None,
        merge: Callable[[MonthTable, DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.month_of = month_of
        self.base = base
        self.month_range = month_range
        self.merge = merge
        self._entries: list | None = None
        self._is_branch = False
        self._written: dict[str, dt.datetime] = {}

    # ---- commit log -------------------------------------------------------------------------
    def _log(self) -> list:
        if self._entries is None:
            try:
                self._entries = self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_log").collect()
            except AnalysisException as err:
                if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                    raise
                self._entries = []
        return self._entries

    def _append_log(self, rows: list[tuple]) -> None:
        if not self._is_branch:
            frame = self.spark.createDataFrame(rows, LOG_SCHEMA)
            frame.coalesce(1).write.mode("append").json(f"{self.root}/_log")
        self._entries = self._log() + [_row(r) for r in rows]

    def refresh(self) -> None:
        """Forget the cached commit log, to see commits made by another writer."""
        if not self._is_branch:
            self._entries = None

    def tags(self) -> set[str]:
        """Tags of all commits so far."""
        return {r["tag"] for r in self._log() if r["tag"]}

    def has_tag(self, tag: str) -> bool:
        """Whether a commit with ``tag`` has landed."""
        return tag in self.tags()

    def _current(self) -> dict[str | None, str]:
        newest: dict[str | None, tuple[int, str]] = {}
        for r in self._log():
            if r["kind"] != "month":
                continue
            seen = newest.get(r["month"])
            if seen is None or r["version"] > seen[0]:
                newest[r["month"]] = (r["version"], r["path"])
        return {m: p for m, (_, p) in newest.items() if p != FROM_BASE}

    def _rewritten(self) -> dict[str | None, int]:
        """The version that last rewrote each month."""
        versions: dict[str | None, int] = {}
        for r in self._log():
            if r["kind"] == "month":
                versions[r["month"]] = max(r["version"], versions.get(r["month"], 0))
        return versions

    def _upserts(self) -> dict[str, set[str | None]]:
        """Folders of the upserts that readers merge in, with the months that have not taken them in yet."""
        rewritten = self._rewritten()
        found: dict[str, set[str | None]] = {}
        for r in self._log():
            if r["kind"] == UPSERT and r["version"] > rewritten.get(r["month"], 0):
                found.setdefault(r["path"], set()).add(r["month"])
        return found

    def versions(self) -> list[tuple[int, str | None]]:
        """``(version, tag)`` of every commit, oldest first."""
        return sorted(((r["version"], r["tag"]) for r in self._log() if r["kind"] == "commit"), key=lambda v: v[0])

    def notes(self, kind: str) -> list[str]:
        """Locations that commits have recorded as ``kind``, oldest first."""
        return [r["path"] for r in sorted(self._log(), key=lambda r: r["version"]) if r["kind"] == kind]

    def last_note(self, kind: str) -> tuple[int, str] | None:
        """Version and text of the newest of :meth:`notes`; None without any."""
        return max(((r["version"], r["path"]) for r in self._log() if r["kind"] == kind), default=None)

    # ---- earlier states ---------------------------------------------------------------------
    def branch(self, before: int | None = None) -> MonthTable:
        """The table as it was before version ``before`` (as it is now, by default), to try changes on.

        Commits to a branch write data but no log, so nobody else sees them until :meth:`adopt` takes
        them over. A branch that is given up leaves only unused data folders.
        """
        other = MonthTable(self.spark, self.root, self.schema, self.month_of, self.base, self.month_range, self.merge)
        other._entries = [r for r in self._log() if before is None or r["version"] < before]
        other._is_branch = True
        return other

    def adopt(self, other: MonthTable, tags: Iterable[str] = ()) -> int:
        """Make the state of a branch the table's own in one commit, with its new tags and ``tags``; returns the version.

        Months of the branch take in their upserts first.
        """
        other.merge_upserts()
        mine, theirs = self._current(), other._current()
        beside = set().union(*self._upserts().values())
        every = dict.fromkeys([*mine, *theirs, *beside])
        months = [m for m in every if m in beside or m not in mine or m not in theirs or mine[m] != theirs[m]]
        version = self._next_version()
        entries = [(version, "month", m, theirs.get(m, FROM_BASE), None) for m in months]
        new = sorted((other.tags() - self.tags() - {MERGED}) | set(tags))
        self._append_log(entries + [(version, "commit", None, None, tag) for tag in new or [None]])
        self._written.update(other._written)
        return version

    def remove_old_copies(self, min_age: dt.timedelta = dt.timedelta(0)) -> list[str]:
        """Remove the folders of months and upserts that this object wrote at least ``min_age`` ago and the table no longer uses.

        Returns the removed folders. Folders written by other runs are never touched. Only whole folders that no current
        month points at go, so readers of the current state are not disturbed and a stopped clean-up can be repeated. An earlier
        state whose folders are gone can no longer be read.
        """
        used, now = {*self._current().values(), *self._upserts()}, dt.datetime.now()
        removed = []
        for folder, written in self._written.items():
            if now - written < min_age:
                continue
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            files = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
            if not files.exists(path):
                continue
            for entry in files.listStatus(path):
                month = f"{folder}/{entry.getPath().getName()}"
                if entry.isDirectory() and month not in used and files.delete(entry.getPath(), True):
                    removed.append(month)
        return removed

    def exists(self) -> bool:
        """Whether the table has a base or at least one commit."""
        return self.base is not None or bool(self._log())

    # ---- reading ----------------------------------------------------------------------------
    def _base_rows(self) -> DataFrame:
        frame = self.spark.read.parquet(self.base)
        return frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def read(
        self,
        months: Iterable[str | None] | None = None,
        with_month: bool = False,
        min_month: str | None = None,
    ) -> DataFrame:
        """The table's rows, or only those of ``months``; ``with_month`` adds the ``month`` column.

        Only the folders of the wanted months are listed and scanned. ``min_month`` keeps months on
        or after it (and drops the null month), pruning whole folders before any file is opened.
        """
        months = None if months is None else set(months)
        rows, upserts = self.parts(months, min_month)
        if upserts is not None:
            rows = self.merge(self, rows, upserts)
        return rows.withColumn(MONTH, self.month_of()) if with_month else rows

    def parts(self, months: Iterable[str | None] | None = None, min_month: str | None = None) -> tuple[DataFrame, DataFrame | None]:
        """The rows that :meth:`read` merges: those stored in months or in the base, and the upserts beside them, which have the
        column :data:`ORDER` too; None without any."""
        months = None if months is None else set(months)
        return self._stored(months, min_month), self._added(months, min_month)

    def stored_keys(self, keys: Iterable[str], months: Iterable[str | None] | None = None) -> DataFrame:
        """The ``keys`` of all rows of the table, some more than once. Nothing is merged for it."""
        rows, upserts = self.parts(months)
        keys = list(keys)
        return rows.select(*keys) if upserts is None else rows.select(*keys).unionByName(upserts.select(*keys))

    def _added(self, months: set | None, min_month: str | None) -> DataFrame | None:
        wanted = lambda m: (months is None or m in months) and (min_month is None or (m is not None and m >= min_month))
        paths = [path for path, own in self._upserts().items() if any(wanted(m) for m in own)]
        if not paths:
            return None
        month, rows = self.month_of(), self.spark.read.schema(self._upsert_schema()).parquet(*paths)
        if months is not None:
            rows = rows.where(_in(month, months))
        if min_month is not None:
            rows = rows.where(month >= min_month)
        # Months rewritten since the first of these upserts have taken in some of them.
        oldest, taken_in = min(int(path.rsplit("=", 1)[1]) for path in paths), {}
        for m, version in self._rewritten().items():
            if version > oldest:
                taken_in.setdefault(version, set()).add(m)
        for version, own in taken_in.items():
            rows = rows.where((F.col(ORDER) > version) | _not_in(month, own))
        return rows

    def _stored(self, months: set | None, min_month: str | None) -> DataFrame:
        current, wanted = self._current(), months
        if min_month is not None:
            later = {m for m in current if m is not None and m >= min_month}
            wanted = later if wanted is None else {m for m in wanted if m is not None and m >= min_month}
            if self.base is not None and months is None:
                month = self.month_of()
                return self._read(current, wanted, month >= F.lit(min_month))
        return self._read(current, wanted)

    def _read(self, current: dict, wanted: set | None, base_filter: Column | None = None) -> DataFrame:
        paths = [p for m, p in current.items() if p and (wanted is None or m in wanted)]
        empty = self.spark.createDataFrame([], self.schema)
        committed = self.spark.read.schema(self.schema).parquet(*paths) if paths else empty
        rows = committed
        if self.base is not None:
            base_months = None if wanted is None else wanted - set(current)
            if base_months is None or base_months or base_filter is not None:
                base = self._base_rows()
                month = self.month_of()
                keep = _not_in(month, set(current))
                if base_filter is not None:
                    keep = keep & F.coalesce(base_filter, F.lit(False))
                elif base_months is not None:
                    keep = keep & _in(month, base_months)
                    if self.month_range is not None:
                        base = base.where(_any(self.month_range(*r) for r in month_runs(base_months)))
                rows = rows.unionByName(base.where(keep))
        return rows

    def stored_rows(self) -> DataFrame:
        """Every row in the table's data folders, whether the table still uses it or not; the base is not among them."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/data/*/*")

    def months(self) -> DataFrame:
        """Distinct months of the table as a one-column DataFrame (``month``)."""
        return self.read(with_month=True).select(MONTH).distinct()

    # ---- writing ----------------------------------------------------------------------------
    def write_months(self, rows: DataFrame) -> str:
        """Write ``rows`` to a new data folder, one sub-folder per month, and return the folder.

        Nothing is visible to readers until :meth:`publish` records months of this folder. The write
        is rebalanced on the month (adaptive execution splits a large month into several files and
        merges small ones), then partitioned into one folder per month.
        """
        folder = self._new_folder()
        frame = rows.select(*[F.col(f.name) for f in self.schema.fields]).withColumn(MONTH, self.month_of())
        frame.hint("rebalance", MONTH).write.mode("errorifexists").partitionBy(MONTH).parquet(folder)
        return folder

    def publish(
        self, folder: str, months: Iterable[str | None], tag: str | None = None, notes: dict[str, str] | None = None
    ) -> int:
        """Point ``months`` at their sub-folders of ``folder`` in one commit; returns its version.

        Every listed month must hold rows in ``folder``. One small log file is the whole commit. ``notes`` records
        locations that belong to it, by kind (see :meth:`notes`). A folder of :meth:`write_upserts` is added beside the months.
        """
        version = self._next_version()
        if folder.rsplit("/", 1)[1].startswith(f"{UPSERT}="):
            entries = [(version, UPSERT, m, folder, tag) for m in dict.fromkeys(months)]
        else:
            entries = [(version, "month", m, _month_folder(folder, m), tag) for m in dict.fromkeys(months)]
        entries += [(version, kind, None, place, tag) for kind, place in (notes or {}).items()]
        entries.append((version, "commit", None, folder, tag))
        self._append_log(entries)
        return version

    def write_upserts(self, rows: DataFrame) -> str:
        """Write ``rows`` to a new data folder as upserts for the next commit and return the folder.

        Nothing is visible to readers until :meth:`publish` adds the folder to the months of the rows.
        """
        version = self._next_version()
        folder = self._new_folder()
        rows.select(*self.schema.names, F.lit(version).cast("long").alias(ORDER)).write.parquet(f"{folder}/{UPSERT}={version}")
        return f"{folder}/{UPSERT}={version}"

    def write_upserts_in_order(self, rows: DataFrame, place: str) -> tuple[str, int]:
        """Write the upserts of several commits at once; the column ``place`` counts these from 0.

        Returns the data folder and the version of the first commit. :meth:`publish_in_order` makes them visible.
        """
        version = self._next_version()
        folder = self._new_folder()
        numbered = rows.select(*self.schema.names, (F.col(place) + version).cast("long").alias(ORDER))
        numbered.withColumn(UPSERT, F.col(ORDER)).hint("rebalance", UPSERT).write.partitionBy(UPSERT).parquet(folder)
        return folder, version

    def publish_in_order(self, folder: str, version: int, commits: list[tuple[str | None, Iterable[str | None]]]) -> None:
        """Add the upserts of :meth:`write_upserts_in_order`: a commit of its own for each tag and its months, all or none.

        A commit without months adds nothing but its tag.
        """
        entries = []
        for version, (tag, months) in enumerate(commits, version):
            place = f"{folder}/{UPSERT}={version}"
            entries += [(version, UPSERT, m, place, tag) for m in months]
            entries.append((version, "commit", None, place if months else None, tag))
        if entries:
            self._append_log(entries)

    def read_upserts(self, folder: str) -> DataFrame:
        """The rows written as upserts to ``folder``, published or not, with :data:`ORDER`."""
        return self.spark.read.schema(self._upsert_schema()).parquet(folder).select(*self.schema.names, ORDER)

    def merge_upserts(self) -> None:
        """Take all upserts into their months, in one commit. What the table returns stays the same."""
        if months := set().union(*self._upserts().values()):
            self.commit_months(self.read(months), months, MERGED)

    def _next_version(self) -> int:
        return 1 + max((r["version"] for r in self._log()), default=0)

    def _new_folder(self) -> str:
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        self._written[folder] = dt.datetime.now()
        return folder

    def _upsert_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(ORDER, T.LongType())])

    def commit_months(
        self, rows: DataFrame, months: Iterable[str | None], tag: str | None = None, notes: dict[str, str] | None = None
    ) -> int:
        """Replace the content of ``months`` with ``rows`` in one commit; returns the new version.

        Every listed month must hold at least one row of ``rows``, and ``rows`` no row of another
        month: callers list the months of the source they merge, so both hold by construction.
        """
        return self.publish(self.write_months(rows), months, tag, notes)

    def commit_empty(self, months: Iterable[str | None], tag: str | None = None) -> int:
        """Replace the content of ``months`` with no rows in one commit; returns the new version."""
        version = self._next_version()
        entries = [(version, "month", m, None, tag) for m in dict.fromkeys(months)]
        self._append_log([*entries, (version, "commit", None, None, tag)])
        return version

    def commit_tag(self, tag: str | None, notes: dict[str, str] | None = None) -> None:
        """Record ``tag`` and ``notes`` without changing any data (for a step that had nothing to write)."""
        version = self._next_version()
        entries = [(version, kind, None, text, tag) for kind, text in (notes or {}).items()]
        self._append_log([*entries, (version, "commit", None, None, tag)])


def _row(values: tuple) -> Row:
    return Row(**dict(zip(LOG_SCHEMA.names, values)))


def _month_folder(folder: str, month: str | None) -> str:
    return f"{folder}/{MONTH}={NULL_PARTITION if month is None else month}"


def month_runs(months: Iterable[str | None]) -> list[tuple[str | None, str | None]]:
    """First and last month of each run of neighbouring months; the null month is a run of its own.

    A few long ranges filter rows much faster than one range for each month.
    """
    runs: list[list] = []
    for month in sorted(m for m in months if m is not None):
        number = int(month[:4]) * 12 + int(month[5:])
        if runs and number == runs[-1][2] + 1:
            runs[-1][1:] = month, number
        else:
            runs.append([month, month, number])
    return [(first, last) for first, last, _ in runs] + ([(None, None)] if None in months else [])


def _any(conditions) -> Column:
    result = F.lit(False)
    for cond in conditions:
        result = result | cond
    return result


def _in(month: Column, months: set) -> Column:
    named = [m for m in months if m is not None]
    cond = month.isin(named) if named else F.lit(False)
    if None in months:
        cond = cond | month.isNull()
    return F.coalesce(cond, F.lit(False))


def _not_in(month: Column, months: set) -> Column:
    return ~_in(month, months)


def distinct_months(rows: DataFrame, month: Column) -> list[str | None]:
    """The distinct months of ``rows`` (a short list: one entry per calendar month, at most)."""
    return [r[0] for r in rows.select(month.alias(MONTH)).distinct().collect()]
