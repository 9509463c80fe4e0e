"""A merge-on-read Parquet table that replaces rows by key without a full rewrite."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    raise_error,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from millrace.folders import Folder
from millrace.operators.clustering import cluster_by
from millrace.operators.joins import anti_join, semi_join, lookup_join
from millrace.operators.latest import greatest_per_key
from millrace.sources.marks import IdempotencyKey
from millrace.sources.slots import (
    SLOT_COL,
    KeyPruningFilter,
    with_slot,
    write_with_small_pages,
    write_clustered_by_slot,
)

# Metadata columns that patches add to the table schema.
VERSION, ADDED = "_version", "_added"

_SNAPSHOTS, _PATCHES = "snapshots", "patches"
# Snapshot kinds. A rewrite contains only existing data.
_SNAPSHOT, _REWRITE = "snapshot", "rewrite"
# Patch kinds. An upsert has no before images. An offer is a conditional upsert, resolved by rank.
_MERGE = "merge"
_UPSERT = "upsert"
_OFFER = "offer"
_CREATED_EMPTY = IdempotencyKey("empty", 0)

# Commits are sharded into subfolders of this many versions, so a micro-batch lists only the latest.
_VERSIONS_PER_SHELF = 1000

# Every tenth version, compact if the patches have reached a quarter of the snapshot's size or are
# too numerous to list quickly. The size threshold limits write amplification to about five bytes
# rewritten per byte changed.
_COMPACTION_INTERVAL = 10
_MAX_PATCH_SHARE = 0.25
_MAX_PATCHES = 1000


class _Commit(NamedTuple):
    """Metadata for one write, fully encoded in its folder name: ``<version>.<kind>[.<mark>]``."""

    version: int
    kind: str
    mark: IdempotencyKey | None = None

    @property
    def is_snapshot(self) -> bool:
        return self.kind in (_SNAPSHOT, _REWRITE)

    @property
    def folder(self) -> str:
        root = _SNAPSHOTS if self.is_snapshot else _PATCHES
        name = f"{root}/{self.version // _VERSIONS_PER_SHELF:07d}/{self.version:010d}.{self.kind}"
        return f"{name}.{self.mark}" if self.mark else name

    @classmethod
    def parse(cls, name: str) -> _Commit:
        version, kind, *key_suffix = name.split(".", 2)
        return cls(int(version), kind, *map(IdempotencyKey.parse, key_suffix))


class KeyedTable:
    """A merge-on-read table consisting of the latest snapshot and the patches written since.

    Snapshots and patches are immutable Parquet folders published by atomic rename, so readers
    always see a consistent version. A patch contains the rows that a write removed and added, and
    supersedes all earlier rows with the same keys. The exception is :meth:`offer`, whose rows are
    ranked against the earlier ones. Key comparison is null-safe.

    Writes whose :class:`IdempotencyKey` is at or before the committed position are skipped, which
    makes micro-batch replays idempotent. Only one writer is supported at a time. Lookups prune on
    the first key column, so it should be the most selective one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self._folder = Folder.at(spark, path)
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._schema = declared_schema.toNullable() if declared_schema else None

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> KeyedTable | None:
        """Open the table at ``path`` with its stored keys and schema, or return None if absent."""
        table = cls(spark, path, [])
        if not (table._folder / _SNAPSHOTS).exists() or table.version() is None:
            return None
        table.keys = table._stored_schema()[SLOT_COL].metadata["keys"]
        return table

    @property
    def schema(self) -> StructType:
        """The declared schema, falling back to the latest snapshot's schema."""
        if self._schema is None:
            self._schema = StructType(
                [f for f in self._stored_schema() if f.name != SLOT_COL]
            )
        return self._schema

    @property
    def patches_path(self) -> str:
        """The folder containing one subfolder per patch, for downstream streaming readers."""
        return f"{self._folder.path}/{_PATCHES}"

    def version(self) -> int | None:
        """Return the latest version, or None if the table doesn't exist."""
        return next((commit.version for commit in self._history()), None)

    def exists(self) -> bool:
        """Return whether the folder contains this table or plain Parquet files to migrate."""
        return self.version() is not None or bool(self._plain_names())

    def position(self, source: str) -> int | None:
        """Return the last committed position for ``source``, or None if it has no commits."""
        idempotency_keys = (commit.mark for commit in self._history() if commit.mark)
        return next(
            (key.position for key in idempotency_keys if key.source == source), None
        )

    def has(self, idempotency_key: IdempotencyKey | None) -> bool:
        """Return whether the write with this idempotency key has been committed."""
        last_position = (
            self.position(idempotency_key.source) if idempotency_key else None
        )
        return last_position is not None and last_position >= idempotency_key.position

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        if self.version() is None and self._plain_names():
            return self._plain_rows()
        return self._overlay(self._filled_layers(version), self._scan)

    def probe(
        self, rows: DataFrame, condition: Column, aggregates: Sequence[Column]
    ) -> tuple[KeyPruningFilter | None, tuple]:
        """Return a pruning filter for rows matching ``condition``, and ``aggregates`` of all rows.

        Both are computed in one pass. The filter is None if the table is empty. Passing it to a
        lookup as ``probe`` avoids another pass.
        """
        if not self._filled_layers():
            return None, rows.agg(*aggregates).first()
        pruning_filter = KeyPruningFilter.of(
            rows, self.schema[self.keys[0]], condition, aggregates
        )
        return pruning_filter, pruning_filter.totals

    def rows_for(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str] | None = None,
        *,
        unique: bool = False,
        probe: KeyPruningFilter | None = None,
    ) -> DataFrame:
        """Return the stored rows that match ``lookup_df`` on the key columns or a prefix of them.

        If the table's keys are ``unique``, all versions of a key fit in one task, so a single scan
        is enough.
        """
        layers = self._filled_layers()
        if layers and not probe:
            probe = KeyPruningFilter.of(lookup_df, self.schema[self.keys[0]])

        def scan_matches(commits: list[_Commit]) -> DataFrame:
            return semi_join(self._scan(commits, probe), lookup_df, keys or self.keys)

        if (
            unique
            and len(layers) > 1
            and all(commit.kind != _OFFER for commit in layers)
        ):
            return self._newest_rows(scan_matches(layers))
        return self._overlay(layers, scan_matches)

    def rows_hashing_like(
        self, lookup_df: DataFrame, *, probe: KeyPruningFilter | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``lookup_df`` by 64-bit key hash, including collisions.

        Callers must compare the actual keys, and each key's rows must fit in one task. Only the
        hashes of ``lookup_df`` are shuffled. The table is scanned once even if the result is reused.
        """
        layers = self._filled_layers()
        if not layers or any(commit.kind == _OFFER for commit in layers):
            return self.rows_for(lookup_df, probe=probe).hint("rebalance")
        key_hash = xxhash64(
            *(col(key).cast(self.schema[key].dataType) for key in self.keys)
        )
        hashes_df = lookup_df.select(key_hash.alias("_digest")).distinct()
        rows = self._scan(
            layers, probe or KeyPruningFilter.of(lookup_df, self.schema[self.keys[0]])
        )
        # Use null-safe equality so that a skewed key can be split, as in lookup_join.
        rows = rows.join(hashes_df, key_hash.eqNullSafe(col("_digest")), "left_semi")
        return self._newest_rows(rows)

    def changes(self, after: int, up_to: int) -> DataFrame | None:
        """Return the rows removed and added in ``(after, up_to]``, or None if not fully recorded."""
        later_commits = takewhile(
            lambda commit: commit.version > after, self._history()
        )
        patches = [
            commit
            for commit in later_commits
            if commit.kind == _MERGE and commit.version <= up_to
        ]
        return (
            self._scan(patches) if patches and len(patches) == up_to - after else None
        )

    def ensure(self) -> KeyedTable:
        """Create the table with its declared schema if it doesn't exist.

        Plain Parquet files in its folder are copied into the first snapshot. The originals are
        left in place and ignored from then on.
        """
        if self.version() is not None:
            return self
        if self._plain_names():
            rows = self._plain_rows()
            self._write(rows, _Commit(0, _REWRITE), rows.count())
            return self
        return self.overwrite(self._no_rows(), _CREATED_EMPTY)

    def overwrite(
        self,
        rows: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        row_count: int = 0,
    ) -> KeyedTable:
        """Overwrite the table with ``rows``, filling missing declared columns with nulls.

        Pass an estimated ``row_count`` to partition the snapshot now rather than at compaction.
        """
        if not self.has(idempotency_key):
            self._schema = self._schema or rows.schema.toNullable()
            commit = _Commit(self._next_version(), _SNAPSHOT, idempotency_key)
            self._write(conform_to_schema(rows, self._schema), commit, row_count)
        return self

    def upsert(
        self, rows: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Upsert ``rows`` by key without reading the table."""
        self.replace(None, rows, idempotency_key)

    def offer(
        self, rows: DataFrame, rank: str, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Conditionally upsert ``rows``, keeping the highest-ranked existing or new row per key.

        ``rank`` is a SQL expression and must be the same in every call. Ties keep the earliest
        write. The write doesn't read the table; conflicts are resolved on read and at compaction.
        """
        if self.has(idempotency_key):
            return
        version = self._next_version()
        patch_df = rows.select("*", lit(version).cast("long").alias(VERSION))
        patch_df = conform_to_schema(patch_df, self._patch_schema()).withMetadata(
            VERSION, {"rank": rank}
        )
        self._add_patch(patch_df, _Commit(version, _OFFER, idempotency_key))

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        idempotency_key: IdempotencyKey | None = None,
        *,
        stored: DataFrame | None = None,
    ) -> None:
        """Replace the stored rows matching the batch's keys with ``merge_fn(stored)``.

        Spark runs the lookup twice if ``merge_fn`` uses only some of the columns. To avoid this,
        cache the result of :meth:`rows_for` and pass it as ``stored``.
        """
        if stored is None:
            # Rebalancing the matches avoids small files and lets Spark reuse the shuffle, so the
            # table is scanned once for both uses.
            stored = self.rows_for(batch_df).hint("rebalance")
        self.replace(stored, merge_fn(stored), idempotency_key)

    def replace_where(
        self,
        key_filter: Column,
        rows: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Replace the stored rows matching ``key_filter`` with the ``rows`` that match it."""
        self.replace(
            self.read().filter(key_filter), rows.filter(key_filter), idempotency_key
        )

    def replace(
        self,
        old: DataFrame | None,
        new: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Upsert ``new`` by key and delete the keys that appear only in ``old``."""
        if self.has(idempotency_key):
            return
        version = self._next_version()
        patch_df = new.selectExpr("*", f"{version}L AS {VERSION}", f"true AS {ADDED}")
        if old is not None:
            old = old.selectExpr("*", f"{version}L AS {VERSION}", f"false AS {ADDED}")
            patch_df = old.unionByName(patch_df, allowMissingColumns=True)
        commit = _Commit(version, _UPSERT if old is None else _MERGE, idempotency_key)
        self._add_patch(conform_to_schema(patch_df, self._patch_schema()), commit)

    def compact(self, by: Sequence[str] | None = None) -> None:
        """Compact any patches into a snapshot optimized for merges, or clustered ``by`` columns."""
        snapshot, patches = self._layers()
        if not patches and by is None:
            return
        # Reuse the last patch's version so that consumers of changes() see no gap.
        commit = _Commit(
            patches[-1].version if patches else snapshot.version + 1, _REWRITE
        )
        rows = self.read()
        max_row_count = self._scan([snapshot, *patches]).count()
        if by is None:
            self._write(rows, commit, max_row_count)
            return
        with (self._folder / commit.folder).staged() as staging:
            write_with_small_pages(
                with_slot(cluster_by(rows, by, max_row_count), self.keys), staging
            )

    def has_patches(self) -> bool:
        """Return whether anything was written since the last snapshot or compaction."""
        return bool(self._layers()[1])

    def obsolete_paths(self, oldest_version: int) -> list[str]:
        """Return the folders that are safe to delete when retaining ``oldest_version`` and later."""
        snapshot, _ = self._layers(oldest_version)
        commits = list(self._history())[::-1]
        latest_per_source = {
            commit.mark.source: commit for commit in commits if commit.mark
        }.values()
        return [
            self._path(c)
            for c in commits[: commits.index(snapshot)]
            if c not in latest_per_source
        ]

    def _overlay(
        self, layers: list[_Commit], scan: Callable[[list[_Commit]], DataFrame]
    ) -> DataFrame:
        if not layers:
            return self._no_rows()
        ranked_commits = [commit for commit in layers if commit.kind == _OFFER]
        unranked_commits = [commit for commit in layers if commit.kind != _OFFER]

        def scan_live_rows(commits: list[_Commit]) -> DataFrame:
            later_commits = [
                commit
                for commit in unranked_commits
                if commit.version > commits[0].version
            ]
            if not later_commits:
                return scan(commits).filter(f"{ADDED} IS NOT FALSE")
            # Nothing supersedes the last patch, so exclude its rows from the join.
            older_commits = [
                commit
                for commit in commits
                if commit.version < later_commits[-1].version
            ]
            rows = scan(older_commits).filter(f"{ADDED} IS NOT FALSE")
            remaining_commits = commits[len(older_commits) :]
            latest_versions_df = (
                scan(later_commits)
                .groupBy(*self.keys)
                .agg(expr(f"max({VERSION}) AS _newest"))
            )
            is_superseded = expr(f"coalesce({VERSION}, -1) < _newest")
            rows = lookup_join(
                rows, latest_versions_df, self.keys, "left_anti", is_superseded
            )
            return (
                rows.union(scan_live_rows(remaining_commits))
                if remaining_commits
                else rows
            )

        if not ranked_commits:
            rows = scan_live_rows(unranked_commits)
        elif not unranked_commits:
            rows = self._best(scan_live_rows(ranked_commits), ranked_commits[-1])
        else:
            base_df = scan_live_rows(unranked_commits)
            updates_df = scan_live_rows(ranked_commits)
            candidates_df = semi_join(base_df, updates_df, self.keys).union(updates_df)
            rows = anti_join(base_df, updates_df, self.keys).union(
                self._best(candidates_df, ranked_commits[-1])
            )
        return rows.drop(VERSION, ADDED)

    def _newest_rows(self, rows: DataFrame) -> DataFrame:
        """Return the live rows from each key's latest write, given its rows from all versions."""
        rows = rows.withColumn(
            "_newest", F.max(VERSION).over(Window.partitionBy(*self.keys))
        )
        rows = rows.filter(f"{VERSION} <=> _newest AND {ADDED} IS NOT FALSE")
        return rows.drop(VERSION, ADDED, "_newest")

    def _best(self, candidates_df: DataFrame, ranked_commit: _Commit) -> DataFrame:
        rank = (
            self.spark.read.parquet(self._path(ranked_commit))
            .schema[VERSION]
            .metadata["rank"]
        )
        sort_key = expr(f"struct({rank}, -coalesce({VERSION}, -1))")
        return greatest_per_key(candidates_df, self.keys, sort_key)

    def _add_patch(self, patch_df: DataFrame, commit: _Commit) -> None:
        self._write(patch_df, commit)
        if commit.version % _COMPACTION_INTERVAL == 0 and self._compaction_is_due():
            self.compact()

    def _history(self) -> Iterator[_Commit]:
        """Yield commits, newest first. A compaction is newer than a patch with the same version."""
        # List patches first so that a patch is never seen without its base snapshot.
        roots = self._folder / _PATCHES, self._folder / _SNAPSHOTS
        for shard in sorted(
            {name for root in roots for name in root.names()}, reverse=True
        ):
            commits = [
                _Commit.parse(name) for root in roots for name in (root / shard).names()
            ]
            yield from sorted(
                commits, key=lambda c: (c.version, c.is_snapshot), reverse=True
            )

    def _layers(self, version: int | None = None) -> tuple[_Commit, list[_Commit]]:
        """Return a version's base snapshot and the patches to apply to it, oldest first."""
        patches = []
        for commit in self._history():
            if version is None or commit.version <= version:
                if commit.is_snapshot:
                    return commit, patches[::-1]
                patches.append(commit)
        raise FileNotFoundError(f"no such table or version at {self._folder.path}")

    def _filled_layers(self, version: int | None = None) -> list[_Commit]:
        """Return the commits to read for a version, omitting the initial empty snapshot.

        Omitting it lets the initial load, which is the largest batch, skip all joins.
        """
        snapshot, patches = self._layers(version)
        return patches if snapshot.mark == _CREATED_EMPTY else [snapshot, *patches]

    def _next_version(self) -> int:
        version = self.version()
        return 0 if version is None else version + 1

    def _compaction_is_due(self) -> bool:
        snapshot, patches = self._layers()
        patch_bytes = sum((self._folder / patch.folder).size() for patch in patches)
        snapshot_bytes = (self._folder / snapshot.folder).size()
        return (
            len(patches) >= _MAX_PATCHES
            or patch_bytes >= _MAX_PATCH_SHARE * snapshot_bytes
        )

    def _patch_schema(self) -> StructType:
        return StructType(list(self.schema)).add(VERSION, "long").add(ADDED, "boolean")

    def _stored_schema(self) -> StructType:
        snapshot, _ = self._layers()
        return self.spark.read.parquet(
            self._path(snapshot), recursiveFileLookup=True
        ).schema

    def _no_rows(self) -> DataFrame:
        null_struct = lit(None).cast(self.schema).alias("row")
        return self.spark.range(1).filter("false").select(null_struct).select("row.*")

    def _plain_names(self) -> list[str]:
        return [
            name for name in self._folder.names() if name not in (_SNAPSHOTS, _PATCHES)
        ]

    def _plain_rows(self) -> DataFrame:
        is_partitioned = any("=" in name for name in self._plain_names())
        options = {"mergeSchema": True, "recursiveFileLookup": not is_partitioned}
        rows = self.spark.read.parquet(self._folder.path, **options)
        return conform_to_schema(rows, self._schema) if self._schema else rows

    def _scan(
        self, commits: Sequence[_Commit], probe: KeyPruningFilter | None = None
    ) -> DataFrame:
        """Read the commits in a single scan. Patch metadata columns are null for snapshot rows."""
        paths = list(map(self._path, commits))
        if probe and commits[0].is_snapshot:
            paths[:1] = probe.paths_in(self._folder / commits[0].folder)
        reader = self.spark.read.schema(self._patch_schema().add(SLOT_COL, "integer"))
        rows = reader.parquet(*paths, recursiveFileLookup=True)
        return (rows.filter(probe.condition) if probe else rows).drop(SLOT_COL)

    def _path(self, commit: _Commit) -> str:
        return f"{self._folder.path}/{commit.folder}"

    def _write(self, rows: DataFrame, commit: _Commit, row_count: int = 0) -> None:
        with (self._folder / commit.folder).staged() as staging:
            write_clustered_by_slot(rows, staging, self.keys, row_count)


def filter_added_after(files_df: DataFrame, version: int) -> DataFrame:
    """Filter a recursive scan of a table's folder to the rows added after ``version``.

    Version -1 means the table wasn't keyed yet, so rows from plain Parquet files are included.
    Reading a row from a later write that may have removed rows raises an error.
    """
    commit_pattern = rf"/(?:{_SNAPSHOTS}|{_PATCHES})/\d+/(\d+)\.([a-z]+)"
    commit_version, kind = (
        regexp_extract("_metadata.file_path", commit_pattern, group) for group in (1, 2)
    )
    commit_version = coalesce(commit_version.try_cast("bigint"), lit(0))
    error = raise_error(
        "rows were updated or deleted in a table that is read as append-only"
    )
    append_only_check = when(
        (commit_version == 0) | ((kind == _MERGE) & col(ADDED)), True
    ).otherwise(error)
    is_new = (commit_version > version) & (kind != _REWRITE)
    return files_df.filter(is_new).filter(when(is_new, append_only_check)).drop(ADDED)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``rows`` to ``schema``, filling missing columns with nulls."""
    existing_cols = set(rows.columns)
    missing_cols = {
        f.name: lit(None).cast(f.dataType)
        for f in schema
        if f.name not in existing_cols
    }
    return rows.withColumns(missing_cols).to(schema)
