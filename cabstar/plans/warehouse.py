"""Staging loads, versioned publication and the full and incremental refresh.

Storage model
-------------
All data lives under one *warehouse root* on a shared file system. Nothing is overwritten
or deleted in place:

* A **staging run** is a fresh folder. Each source is loaded into its own attempt folder
  and then committed by writing a one-row marker to the run's ledger. A restarted load
  skips committed sources and writes uncommitted ones to a new attempt folder, so every
  source row lands exactly once however often the load stops; an abandoned attempt is
  never read.
* A **published version** of the warehouse lists, for each of the seven tables, the
  folders holding its rows. Tables are written to new folders, checked, and only then is
  the version's marker written. That single marker is the switch: readers resolve the
  newest complete marker, so they see the previous warehouse until all seven tables pass
  their checks, and never a mix. An incremental load adds a folder to the fact's list
  instead of rewriting it (see :mod:`cabstar.plans.stored_trips`). The marker also names the loads
  that the version holds, so a load that is tried again adds nothing twice.
* Catalog names (``stg.*`` and ``dwh.*``) are views over those folders, re-created from the
  markers by :meth:`Warehouse.attach` in any new session. They are switched one by one; a reader that joins
  tables while others publish pins a version (:meth:`Warehouse.pin`).
"""

from __future__ import annotations

import hashlib
import json
import threading
import time
import zlib
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cabstar.operators import constraints as C
from cabstar.operators import dimensions as dims
from cabstar.operators.access import trip_writer, write_clustered, write_numbered
from cabstar.operators.trips import GREEN, VALID, YELLOW, classified_trips, valid_trips
from cabstar.operators.keys import number_rows
from cabstar.functions.expressions import load_time_literal
from cabstar.schemas import (
    ALL_TABLES,
    FACT_TRIPS,
    TRIP_COLUMNS,
    GREEN_STAGING,
    STAGING,
    WAREHOUSE,
    WAREHOUSE_TABLES,
    YELLOW_STAGING,
    ZONE_LOOKUP_STAGING,
    TableSpec,
)
from cabstar.session import run_id
from cabstar.plans.stored_trips import SOURCE_FILE, part_sql, read_parts, write_days
from cabstar.sources import landed
from cabstar.sources.staging import is_text_source, stage_file_rows, stage_zone_lookup

LOAD_SCHEMA = StructType(
    [
        StructField("source_table", StringType()),
        StructField("target_table", StringType()),
        StructField("rows_written", LongType()),
        StructField("elapsed_seconds", DoubleType()),
        StructField("path", StringType()),
        StructField("attempt", StringType()),
    ]
)
MARKER_SCHEMA = StructType([StructField("version", StringType()), StructField("tables", StringType())])


def _ensure_marker_folder(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Create ``folder`` with an empty marker dataset unless it already exists."""
    spark.createDataFrame([], schema).write.mode("ignore").json(f"{folder}/init")


def _read_markers(spark: SparkSession, folder: str, schema: StructType) -> list:
    """Rows of committed one-row JSON markers under ``folder``.

    An uncommitted marker only has files under ``_temporary``, which listing skips.
    """
    _ensure_marker_folder(spark, folder, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(folder).collect()


def _write_marker(spark: SparkSession, path: str, row: tuple, schema: StructType) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("errorifexists").json(path)


def _view_sql(paths: list[str], spec: TableSpec | None = None) -> str:
    columns = ", ".join(f"CAST({c.name} AS {c.dtype}) AS {c.name}" for c in spec.columns) if spec else "*"
    return " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{p}`" for p in paths)


def read_folders(spark: SparkSession, spec: TableSpec, paths: list) -> DataFrame:
    """The rows of a published table, from its folders or, for the fact, its parts."""
    if spec is FACT_TRIPS:
        return read_parts(spark, paths).select(*spec.column_names)
    frames = [spark.read.schema(spec.struct).parquet(path).select(*spec.column_names) for path in paths]
    return reduce(DataFrame.unionByName, frames)


# -- staging --------------------------------------------------------------------------


@dataclass
class LoadRecord:
    source_table: str
    target_table: str
    rows_written: int
    elapsed_seconds: float
    path: str
    attempt: str


class StagingArea:
    """One staging run: restartable, exactly-once loads of sources into staging tables."""

    def __init__(self, spark: SparkSession, folder: str, new: bool = False):
        self.spark = spark
        self.folder = folder.rstrip("/")
        # A run folder made just now has no ledger yet; an existing one is read on first use.
        self._committed: dict[str, LoadRecord] | None = {} if new else None
        self._lock = threading.Lock()

    @property
    def ledger(self) -> str:
        return f"{self.folder}/_loads"

    def committed(self, refresh: bool = False) -> dict[str, LoadRecord]:
        """Committed loads by source; the first commit of a source wins.

        The ledger is read once per object and kept up to date by :meth:`commit`; pass
        ``refresh`` to re-read it when another process may have committed meanwhile.
        """
        if self._committed is None or refresh:
            out: dict[str, LoadRecord] = {}
            rows = _read_markers(self.spark, self.ledger, LOAD_SCHEMA)
            for r in sorted(rows, key=lambda r: r.attempt):
                out.setdefault(r.source_table, LoadRecord(**r.asDict()))
            self._committed = out
        return dict(self._committed)

    def write_attempt(self, source: str, spec: TableSpec, staged: DataFrame) -> LoadRecord:
        """Write ``staged`` rows to a fresh attempt folder, counting them during the write."""
        return self.write_frame(source, spec.qualified_name, staged.select(*spec.column_names), spec.name)

    def write_frame(self, source: str, target: str, df: DataFrame, folder: str | None = None) -> LoadRecord:
        """Write ``df`` to a fresh attempt folder (not yet committed) and describe the load."""
        attempt = run_id()
        path = f"{self.folder}/{folder or target}/{source}/{attempt}"
        obs = Observation(f"load_{source}_{attempt}")
        started = time.perf_counter()
        trip_writer(df.observe(obs, F.count(F.lit(1)).alias("rows"))).parquet(path)
        elapsed = time.perf_counter() - started
        return LoadRecord(source, target, int(obs.get["rows"]), float(elapsed), path, attempt)

    def commit_frame(self, source: str, target: str, df: DataFrame) -> LoadRecord:
        """Write and commit ``df`` as the load of ``source`` unless it is already committed."""
        done = self.committed().get(source)
        if done is not None:
            return done
        record = self.write_frame(source, target, df)
        self.commit(record)
        return record

    def commit(self, record: LoadRecord) -> None:
        _write_marker(
            self.spark,
            f"{self.ledger}/{record.source_table}/{record.attempt}",
            (record.source_table, record.target_table, record.rows_written, record.elapsed_seconds, record.path, record.attempt),
            LOAD_SCHEMA,
        )
        with self._lock:
            if self._committed is not None:
                self._committed.setdefault(record.source_table, record)

    def commit_together(self, records: list[LoadRecord]) -> None:
        """Commit several loads with one marker file, so that all of them count or none."""
        rows = [tuple(getattr(r, name) for name in LOAD_SCHEMA.fieldNames()) for r in records]
        path = f"{self.ledger}/{records[0].source_table}/{records[0].attempt}"
        self.spark.createDataFrame(rows, LOAD_SCHEMA).coalesce(1).write.mode("errorifexists").json(path)
        self.committed(refresh=True)

    def load_all(self, loads: list[tuple[str, TableSpec, DataFrame]], parallel: int = 4) -> list[LoadRecord]:
        """Load independent sources concurrently (one Spark job each); skips committed ones."""
        done = self.committed()
        todo = [(s, spec, df) for s, spec, df in loads if s not in done]
        def load_one(item):
            record = self.write_attempt(*item)
            self.commit(record)
            return record

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(todo) or 1))) as pool:
            list(pool.map(load_one, todo))
        done = self.committed()
        return [done[s] for s, _, _ in loads]

    def load(self, source: str, spec: TableSpec, staged: DataFrame) -> LoadRecord:
        """Load one source unless it is already committed; returns its load record."""
        done = self.committed().get(source)
        if done is not None:
            return done
        record = self.write_attempt(source, spec, staged)
        self.commit(record)
        return record

    def paths(self, spec: TableSpec) -> list[str]:
        return sorted(r.path for r in self.committed().values() if r.target_table == spec.qualified_name)

    def table(self, spec: TableSpec) -> DataFrame:
        """Rows of all committed loads into ``spec`` (empty, typed, when there are none)."""
        paths = self.paths(spec)
        if not paths:
            return self.spark.createDataFrame([], spec.struct)
        return self.spark.read.schema(spec.struct).parquet(*paths).select(*spec.column_names)

    def metrics(self) -> DataFrame:
        rows = [
            (r.source_table, r.target_table, r.rows_written, r.elapsed_seconds)
            for r in self.committed().values()
        ]
        return self.spark.createDataFrame(
            rows, "source_table string, target_table string, rows_written bigint, elapsed_seconds double"
        )

    def publish(self, namespace: str = STAGING, empty_others: bool = False) -> None:
        """Point ``stg.<table>`` views at the committed loads of this run.

        Tables that this run has not loaded keep their rows, unless ``empty_others`` is set or
        they do not exist yet.
        """
        for spec in (YELLOW_STAGING, GREEN_STAGING, ZONE_LOOKUP_STAGING):
            paths = self.paths(spec)
            if not paths and not empty_others and self.spark.catalog.tableExists(f"{namespace}.{spec.name}"):
                continue
            if not paths:
                empty = f"{self.folder}/{spec.name}/empty"
                self.spark.createDataFrame([], spec.struct).write.mode("ignore").parquet(empty)
                paths = [empty]
            self.spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{spec.name} AS {_view_sql(paths)}")


def stage_source(name: str, raw: DataFrame) -> tuple[TableSpec, DataFrame]:
    """Staging table and conformed rows of a raw source, by the source's table name."""
    if name.startswith("yellow"):
        return YELLOW_STAGING, stage_file_rows(raw, YELLOW_STAGING, text=is_text_source(raw), source=name)
    if name.startswith("green"):
        return GREEN_STAGING, stage_file_rows(raw, GREEN_STAGING, text=is_text_source(raw), source=name)
    if name.startswith("taxi_zone"):
        return ZONE_LOOKUP_STAGING, stage_zone_lookup(raw)
    raise ValueError(f"no staging table for source {name}")


def ingest_sources(staging: StagingArea, sources: dict[str, DataFrame], parallel: int = 4) -> list[LoadRecord]:
    """Stage every source once; safe to call again after a stop at any point.

    Sources load concurrently, each in its own Spark job and attempt folder. The zone lookup
    is checked (key, NOT NULL, lengths) before anything is written, so a bad lookup writes
    nothing.
    """
    loads = []
    done = staging.committed()
    for name, raw in sources.items():
        spec, staged = stage_source(name, raw)
        if spec is ZONE_LOOKUP_STAGING and name not in done:
            C.require_valid(staging.spark, {spec.qualified_name: (staged, spec)})
        loads.append((name, spec, staged))
    return staging.load_all(loads, parallel)


def ingest_files(staging: StagingArea, files: dict[str, str | list[str]], parallel: int = 4) -> list[LoadRecord]:
    """Stage files given by path, each read as CSV or Parquet according to its name.

    ``files`` maps a source name (which names its staging table, e.g. ``yellow_tripdata``) to
    one path or several. Every name is routed before anything is read, so an unsupported file
    fails the whole load up front.
    """
    from cabstar.sources.files import file_format, scan_by_format

    for name, paths in files.items():
        for path in [paths] if isinstance(paths, str) else paths:
            if file_format(path.rstrip("/").rsplit("/", 1)[-1].strip()) is None:
                raise ValueError(f"unsupported file format for {name}: {path}")
    # Each file is a source of its own, conformed by its own names and types.
    sources = {}
    for name, paths in files.items():
        paths = [paths] if isinstance(paths, str) else paths
        for i, path in enumerate(paths):
            sources[name if len(paths) == 1 else f"{name}_{i + 1}"] = scan_by_format(staging.spark, path)
    return ingest_sources(staging, sources, parallel)


LANDED = "landed_files"


def load_landed(staging: StagingArea, files: DataFrame) -> DataFrame:
    """Append the rows of landed trip files to staging; returns the report on every file loaded so far.

    Files that an earlier call has reported on are passed over, whether loaded or rejected. The rows of both feeds and the
    report are committed together, so a stop at any point leaves no file half loaded. One caller may load at a time.
    """
    spark = staging.spark

    def reports() -> list[str]:
        return sorted(r.path for r in staging.committed().values() if r.target_table == LANDED)

    earlier = reports()
    if earlier:
        files = files.join(spark.read.parquet(*earlier).select("file_id"), "file_id", "left_anti")
    batch = f"{LANDED}_{len(earlier) + 1:06d}"
    parsed = spark.read.parquet(staging.write_frame(batch, "parsed_files", landed.parse_files(files)).path)
    loads = [
        staging.write_frame(f"{batch}_{spec.name}", spec.qualified_name, landed.accepted_rows(parsed, spec), spec.name) for spec in landed.TARGETS
    ]
    staging.commit_together([staging.write_frame(batch, LANDED, landed.file_report(parsed)), *loads])
    return spark.read.parquet(*reports())


# -- warehouse ------------------------------------------------------------------------


def view_texts(version: dict[str, list]) -> dict[str, str]:
    """The queries that show a version's seven tables, dimensions first and the fact last."""
    texts = {}
    for spec in WAREHOUSE_TABLES:
        parts = version[spec.name]
        texts[spec.name] = " UNION ALL ".join(part_sql(p, spec) for p in parts) if spec is FACT_TRIPS else _view_sql(parts, spec)
    return texts


def load_names(sources: dict[str, DataFrame]) -> dict[str, str]:
    """For each source read from files a name that is the same whenever the same files are loaded."""
    files = {name: sorted(df.inputFiles()) for name, df in sources.items()}
    return {name: hashlib.sha256("\n".join(found).encode()).hexdigest()[:32] for name, found in files.items() if found}


class Warehouse:
    """Published, versioned star schema under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._published: tuple | None = None
        self._version = 0
        self._versions: dict[int, dict] = {}

    def ensure_namespaces(self) -> None:
        for ns in (STAGING, WAREHOUSE):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")

    def new_staging(self) -> StagingArea:
        return StagingArea(self.spark, f"{self.root}/{STAGING}/{run_id()}", new=True)

    # -- published versions -----------------------------------------------------------
    def published(self, refresh: bool = False) -> dict[str, list] | None:
        """What the newest complete version holds, or None before the first.

        For each table its folders (for the fact, its parts); ``loads`` names the loads it holds, ``landed`` the folders that list the
        landed files taken up, and ``last_trip_id`` the highest id ever given. Read once per object and updated by
        :meth:`publish`; ``refresh`` re-reads the markers.
        """
        if self._published is None or refresh:
            rows = _read_markers(self.spark, f"{self.root}/{WAREHOUSE}/_published", MARKER_SCHEMA)
            self._versions = {int(r.version): json.loads(r.tables) for r in rows}
            self._version = max(self._versions, default=0)
            self._published = (self._versions.get(self._version),)
        return self._published[0]

    def versions(self) -> dict[int, dict[str, list]]:
        """Everything published so far, by version number."""
        self.published(refresh=True)
        return dict(self._versions)

    def pin(self, version: int | None = None) -> str:
        """A catalog namespace that shows all seven tables of one version (the newest by default), whatever is published later."""
        versions = self.versions()
        if version is None:
            version = self._version
        if version not in versions:
            raise LookupError(f"no published version {version}")
        namespace = f"{WAREHOUSE}_{zlib.crc32(self.root.encode()):08x}_{version}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        for name, text in view_texts(versions[version]).items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {text}")
        return namespace

    def table(self, name: str) -> DataFrame:
        spec = next(t for t in WAREHOUSE_TABLES if t.name == name)
        version = self.published()
        if version is None:
            raise LookupError("nothing published yet")
        return read_folders(self.spark, spec, version[name])

    def attach(self) -> None:
        """(Re)create the ``dwh`` views for the newest published version."""
        self.ensure_namespaces()
        version = self.published()
        if version is None:
            return
        for name, text in view_texts(version).items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {WAREHOUSE}.{name} AS {text}")

    def publish_table(self, spec: TableSpec, rows: DataFrame, dimensions: dict[str, DataFrame] | None = None) -> DataFrame:
        """Write one table, check it, and only then show it in the catalog; returns its rows.

        ``dimensions`` are needed for the fact, whose foreign keys must all have a member.
        """
        self.ensure_namespaces()
        path = self.write_version({spec.name: rows}, run_id())[spec.name]
        if spec is FACT_TRIPS:
            path = self._parts_with_trips(path)[0]
        written = read_folders(self.spark, spec, path)
        tables = {spec.qualified_name: (written, spec)}
        reports = {"value_rules": C.value_rules_report(self.spark, tables), "keys": C.key_report(self.spark, tables)}
        orphans = C.orphan_report(self.spark, written, dimensions or {}) if spec is FACT_TRIPS else None
        problems = C.violations(**reports, orphans=orphans)
        if problems:
            raise C.ConstraintViolation(problems)
        text = " UNION ALL ".join(part_sql(p, spec) for p in path) if spec is FACT_TRIPS else _view_sql(path, spec)
        self.spark.sql(f"CREATE OR REPLACE VIEW {spec.qualified_name} AS {text}")
        return written

    def _parts_with_trips(self, written: list[str], kept: list | None = None) -> tuple[list, int]:
        """The parts of a fact, and the highest id in the written folders.

        Folders without trips hold no file and so no column types. They are left out; a fact without any trip is one typed, empty file.
        """
        parts, last = list(kept or []), 0
        for folder in written:
            trips, last_id = write_days(self.spark, folder)
            last = max(last, last_id)
            parts += [folder] if trips else []
        if not parts:
            empty = f"{self.root}/{WAREHOUSE}/{FACT_TRIPS.name}/{run_id()}_empty"
            self.spark.createDataFrame([], FACT_TRIPS.struct.add("pickup_date", "date")).write.parquet(empty)
            write_days(self.spark, empty)
            parts.append(empty)
        return parts, last

    def write_version(self, tables: dict[str, DataFrame], version: str, parallel: int = 4) -> dict[str, list[str]]:
        """Write each given table to a new folder of ``version``; independent writes run concurrently. Trips without ids get them here."""
        specs = [spec for spec in WAREHOUSE_TABLES if spec.name in tables]

        def write(spec: TableSpec) -> tuple[str, str]:
            path = f"{self.root}/{WAREHOUSE}/{spec.name}/{version}"
            rows = tables[spec.name]
            new_trips = spec is FACT_TRIPS and FACT_TRIPS.column_names[0] not in rows.columns
            rows = rows.select(*spec.column_names[new_trips:], *(c for c in rows.columns if c == SOURCE_FILE and spec is FACT_TRIPS))
            if new_trips:
                write_numbered(rows, path)
            elif spec is FACT_TRIPS:  # laid out so that filtered reads skip other days
                write_clustered(rows, path)
            else:
                rows.write.mode("errorifexists").parquet(path)
            return spec.name, path

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(specs)))) as pool:
            return {name: [path] for name, path in pool.map(write, specs)}

    def check(self, folders: dict[str, list[str]], extra: dict[str, tuple[DataFrame, TableSpec]] | None = None) -> list[str]:
        """Run every declared rule over written folders; returns the problems found."""
        tables = {}
        for spec in WAREHOUSE_TABLES:
            df = read_folders(self.spark, spec, folders[spec.name])
            tables[spec.qualified_name] = (df, spec)
        if extra:
            tables.update(extra)
        dims_by_name = {s.name: tables[s.qualified_name][0] for s in WAREHOUSE_TABLES if s is not FACT_TRIPS}
        fact = tables[FACT_TRIPS.qualified_name][0]
        return C.violations(
            value_rules=C.value_rules_report(self.spark, tables),
            keys=C.key_report(self.spark, tables),
            orphans=C.orphan_report(self.spark, fact, dims_by_name),
        )

    def publish(
        self,
        tables: dict[str, DataFrame],
        keep: dict[str, list[str]] | None = None,
        extra_checks: dict[str, tuple[DataFrame, TableSpec]] | None = None,
        appended_only: bool = False,
        loads: Iterable[str] = (),
        landed_files: list[str] | None = None,
        trip_folders: list[str] | None = None,
        trips_expected: int | None = None,
    ) -> dict[str, list]:
        """Write, check and switch to a new version; raises and switches nothing on failure.

        ``keep`` lists folders of the current version carried over (an appended fact keeps
        its earlier folders and adds a new one). With ``appended_only`` the carried-over fact
        folders are not checked again: dimensions only ever gain members, and new rows take
        keys above every existing one, so the earlier rows still pass. ``loads`` name what this version
        adds, ``landed_files`` a folder that lists landed files it takes up. ``trip_folders`` hold trips
        that have been written already, of which there must be ``trips_expected``. Everything that can fail is done before the switch.
        """
        self.published()
        based_on = self._version
        written = self.write_version(tables, run_id())
        keep = keep or {}
        folders = {t.name: [*keep.get(t.name, []), *written.get(t.name, [])] for t in WAREHOUSE_TABLES}
        new_trips = [*written.get(FACT_TRIPS.name, []), *(trip_folders or [])]
        folders[FACT_TRIPS.name], last = self._parts_with_trips(new_trips, keep.get(FACT_TRIPS.name))
        if trips_expected is not None:
            stored = sum(read_parts(self.spark, [folder]).count() for folder in new_trips)
            if stored != trips_expected:
                raise RuntimeError(f"{stored} trips were written instead of {trips_expected}")
        folders["loads"] = [*keep.get("loads", []), *loads]
        folders["landed"] = [*keep.get("landed", []), *(landed_files or [])]
        folders["last_trip_id"] = [max(last, *keep.get("last_trip_id", [0]))]
        checked = dict(folders)
        if appended_only:
            # Carried-over fact folders passed their checks when first published; new rows get
            # keys above all of them, so only the new folder (with every dimension) is checked.
            checked[FACT_TRIPS.name] = new_trips or folders[FACT_TRIPS.name]
        problems = self.check(checked, extra_checks)
        if problems:
            raise C.ConstraintViolation(problems)
        for text in view_texts(folders).values():
            self.spark.sql(text).schema  # a view that cannot be read must not be published
        self.published(refresh=True)
        if self._version != based_on:
            raise RuntimeError(f"version {self._version} was published while this one, based on version {based_on}, was built")
        # Versions are counted, not timed; a second writer of the same number fails on the existing folder.
        version = f"{based_on + 1:012d}"
        _write_marker(self.spark, f"{self.root}/{WAREHOUSE}/_published/{version}", (version, json.dumps(folders)), MARKER_SCHEMA)
        self._published, self._version = (folders,), based_on + 1
        self._versions[self._version] = folders
        self.attach()
        return folders

    def row_counts(self) -> DataFrame:
        """(table_name, row_count) of the seven published tables as a reader sees them."""
        version = self.published() or {}
        out = None
        for spec in WAREHOUSE_TABLES:
            if spec.name not in version:
                continue
            c = read_folders(self.spark, spec, version[spec.name]).select(
                F.lit(spec.name).alias("table_name"), F.lit(1).alias("one")
            )
            out = c if out is None else out.unionByName(c)
        return out.groupBy("table_name").agg(F.count("one").cast("bigint").alias("row_count"))


# -- jobs -----------------------------------------------------------------------------


def declared_columns(spark: SparkSession) -> DataFrame:
    """One row per declared column of the ten tables, in declared order."""
    rows = []
    for spec in ALL_TABLES:
        for i, c in enumerate(spec.columns, start=1):
            rows.append((spec.qualified_name, c.name, i, c.type_name, c.not_null, c.max_length))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, not_null boolean, max_length int"
    )


def build_tables(spark: SparkSession, staging: StagingArea, load_time=None) -> dict[str, DataFrame]:
    """The six dimensions and the fact from committed staging loads; its trips are numbered when they are written."""
    yellow = staging.table(YELLOW_STAGING)
    green = staging.table(GREEN_STAGING)
    lookup = staging.table(ZONE_LOOKUP_STAGING)
    at = load_time_literal(load_time)
    fact = valid_trips(yellow, YELLOW).unionByName(valid_trips(green, GREEN)).withColumns({"created_at": at, "updated_at": at})
    return {
        "dim_date": dims.dim_date(spark),
        "dim_location": dims.dim_location(spark, lookup, [yellow]),
        "dim_payment_type": dims.dim_payment_type(spark),
        "dim_vendor": dims.dim_vendor(spark),
        "dim_taxi_type": dims.dim_taxi_type(spark),
        "dim_rate_code": dims.dim_rate_code(spark, [yellow]),
        "all_taxi_trips": fact,
    }


QUARANTINE_TABLE = f"{STAGING}.rejected_trips"


def quarantine(staging: StagingArea) -> LoadRecord:
    """Write every staged trip the fact load rejects, with its source and first failed rule.

    Rows are classified per committed source load, so each keeps its source table name;
    they are mapped to trip columns exactly as valid trips are. Committed once per run.
    """
    parts = []
    for record in staging.committed().values():
        if record.target_table == YELLOW_STAGING.qualified_name:
            feed, spec = YELLOW, YELLOW_STAGING
        elif record.target_table == GREEN_STAGING.qualified_name:
            feed, spec = GREEN, GREEN_STAGING
        else:
            continue
        rows = staging.spark.read.schema(spec.struct).parquet(record.path)
        parts.append(classified_trips(rows, feed, record.source_table))
    rejected = parts[0]
    for p in parts[1:]:
        rejected = rejected.unionByName(p)
    rejected = rejected.where(F.col("reason") != VALID).select("source_table", "reason", *TRIP_COLUMNS)
    return staging.commit_frame("rejected_trips", QUARANTINE_TABLE, rejected)


def refresh(warehouse: Warehouse, sources: dict[str, DataFrame], load_time=None, keep_rejected: bool = False) -> DataFrame:
    """Full refresh: fresh staging, staged sources, built and checked tables, one switch.

    Returns (table_name, row_count) of the newly published tables. On any failure the
    previously published version stays the one readers see.
    """
    spark = warehouse.spark
    warehouse.ensure_namespaces()
    warehouse.published(refresh=True)
    staging = warehouse.new_staging()
    staging.publish(empty_others=True)  # a failed load leaves no rows of an earlier one behind
    ingest_sources(staging, sources)
    staging.publish()
    if keep_rejected:
        record = quarantine(staging)
        spark.sql(f"CREATE OR REPLACE VIEW {QUARANTINE_TABLE} AS {_view_sql([record.path])}")
    tables = build_tables(spark, staging, load_time)
    lookup = staging.table(ZONE_LOOKUP_STAGING)
    warehouse.publish(tables, loads=load_names(sources).values(), extra_checks={ZONE_LOOKUP_STAGING.qualified_name: (lookup, ZONE_LOOKUP_STAGING)})
    return warehouse.row_counts()


def append_month(warehouse: Warehouse, sources: dict[str, DataFrame], load_time=None) -> DataFrame:
    """Add a further month of yellow trips to the published warehouse.

    New rate codes and location ids (of valid and invalid rows) are inserted as
    placeholders; existing members and fact rows are never changed. The month's valid trips
    get ids above every existing one and are appended as a new fact folder. Files that the warehouse already holds
    add nothing, so a load may be tried again after any failure. Returns the fact's final rows.
    """
    spark = warehouse.spark
    current = warehouse.published(refresh=True)
    if current is None:
        raise LookupError("append_month needs a published warehouse")
    names = load_names(sources)
    sources = {name: raw for name, raw in sources.items() if names.get(name) not in current["loads"]}
    if not sources:
        return warehouse.table("all_taxi_trips")
    staging = warehouse.new_staging()
    ingest_sources(staging, sources)
    new_yellow = staging.table(YELLOW_STAGING)
    numbered = number_rows([valid_trips(new_yellow, YELLOW)], key="trip_id", start=current["last_trip_id"][0] + 1)
    at = load_time_literal(load_time)
    new_fact = numbered.select(
        *[at.alias(c) if c in ("created_at", "updated_at") else F.col(c) for c in FACT_TRIPS.column_names]
    )
    rate = dims.infer_rate_codes(warehouse.table("dim_rate_code"), [new_yellow])
    loc = dims.infer_locations(warehouse.table("dim_location"), [new_yellow])
    folders = warehouse.publish(
        {"dim_rate_code": rate, "dim_location": loc, "all_taxi_trips": new_fact},
        keep={name: paths for name, paths in current.items() if name not in ("dim_rate_code", "dim_location")},
        appended_only=True,
        loads=[names[name] for name in sources if name in names],
    )
    return read_folders(spark, FACT_TRIPS, folders["all_taxi_trips"])

