"""A Parquet table with atomic, exactly-once loads.

A load writes the affected partitions to a new directory, then commits a small manifest with the
location of every partition. Readers use the latest manifest, so failed loads are never visible,
and a load whose id is already recorded is skipped. Unaffected partitions are neither read nor
rewritten. If two writers start from the same manifest, the second to commit fails.

    <path>/data/<folder>/_part=<number>/*.parquet
    <path>/manifests/<version>.json
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, quarter, year
from pyspark.sql.types import StructType

from ledgertide.sources.files import exists, list_names, write_text_atomic, read_text

# A partition with this many layers is compacted by the next load that writes to it.
MAX_LAYERS = 16

_PARTITION_COL = "_part"

LoadId = str | int
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


def partition_by_quarter() -> Column:
    """Partition by quarter of ``period_start``, since loads mostly contain recent months."""
    return year("period_start") * 10 + quarter("period_start")


@dataclass(frozen=True)
class _Manifest:
    """Snapshot metadata: the load count, recorded load ids and each partition's data folders."""

    version: int = 0
    load_ids: list[str] = field(default_factory=list)
    folders: dict[int, list[str]] = field(default_factory=dict)


class IncrementalTable:
    """A table stored at ``path``, partitioned by the non-null integer expression ``partition``.

    Writes are idempotent: they do nothing and return False if the load was already committed.
    All load ids are retained by default; set ``remembered_loads`` if only recent loads can recur.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column | None = None,
        remembered_loads: int | None = None,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.partition = lit(0) if partition is None else partition
        self._is_partitioned = partition is not None
        self._remembered_loads = remembered_loads
        self._sorted_by = sorted_by
        self._last_seen = _Manifest()

    def version(self) -> int:
        """Return the number of committed loads."""
        return self._latest().version

    def has_load(self, load_id: LoadId) -> bool:
        """Return whether this load has already been committed."""
        return str(load_id) in self._latest().load_ids

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally limited to the given partitions."""
        return self._read(self._latest(), partitions)

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the ids of the partitions that these rows belong to."""
        if not self._is_partitioned:
            return {0}
        return {
            part_id for (part_id,) in rows.select(self.partition).distinct().collect()
        }

    def merge(self, load_id: LoadId, changes: DataFrame, merge_fn: MergeFn) -> bool:
        """Rewrite the affected partitions as ``merge_fn(existing rows, changes)``."""
        base = self._latest()
        if str(load_id) in base.load_ids:
            return False
        affected_partitions = self.partitions_of(changes)
        merged = merge_fn(self._read(base, affected_partitions), changes)
        return self._commit(base, load_id, self._placed(merged), affected_partitions)

    def upsert(self, load_id: LoadId, changes: DataFrame, keys: Sequence[str]) -> bool:
        """Insert the changes, replacing existing rows with the same keys."""

        def upsert_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.join(updates, list(keys), "left_anti").unionByName(updates)

        return self.merge(load_id, changes, upsert_rows)

    def replace(self, load_id: LoadId, rows: DataFrame) -> bool:
        """Overwrite the partitions that ``rows`` belong to (dynamic partition overwrite)."""
        return self._commit(self._latest(), load_id, self._placed(rows))

    def append(self, load_no: int, rows: DataFrame) -> bool:
        """Append the rows as partition ``load_no``."""
        partitioned_df = rows.select(
            *self.schema.names, lit(load_no).alias(_PARTITION_COL)
        )
        return self._commit(self._latest(), load_no, partitioned_df)

    def add_layer(
        self,
        load_id: LoadId,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame],
    ) -> bool:
        """Add rows as a new layer, using ``compact`` to rewrite partitions with too many layers."""
        base = self._latest()
        at_limit = {
            part_id
            for part_id, layers in base.folders.items()
            if len(layers) >= MAX_LAYERS
        }
        if to_compact := at_limit and at_limit & self.partitions_of(rows):
            rows = compact(
                self._read(base, to_compact).unionByName(
                    rows.select(*self.schema.names)
                )
            )
        return self._commit(
            base, load_id, self._placed(rows), to_compact, is_layer=True
        )

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the latest manifest, for a retention job to delete."""
        referenced = {
            folder for layers in self._latest().folders.values() for folder in layers
        }
        names = list_names(self.spark, f"{self.path}/data")
        return [f"{self.path}/data/{name}" for name in names if name not in referenced]

    def _read(
        self, manifest: _Manifest, partitions: Collection[int] | None
    ) -> DataFrame:
        paths = [
            f"{self.path}/data/{folder}/{_PARTITION_COL}={part_id}"
            for part_id, layers in manifest.folders.items()
            if partitions is None or part_id in partitions
            for folder in layers
        ]
        if paths:
            return self.spark.read.schema(self.schema).parquet(*paths)
        null_cols = [
            lit(None).cast(column.dataType).alias(column.name) for column in self.schema
        ]
        return self.spark.range(1).select(*null_cols).limit(0)

    def _placed(self, rows: DataFrame) -> DataFrame:
        # Rebalancing coalesces small partitions into one task and splits large ones across tasks.
        df = rows.select(*self.schema.names, self.partition.alias(_PARTITION_COL))
        return df.hint("rebalance", _PARTITION_COL).sortWithinPartitions(
            _PARTITION_COL, *self._sorted_by
        )

    def _commit(
        self,
        base: _Manifest,
        load_id: LoadId,
        partitioned_df: DataFrame,
        replaced_partitions: Collection[int] = (),
        is_layer: bool = False,
    ) -> bool:
        if str(load_id) in base.load_ids:
            return False
        folder = uuid.uuid4().hex
        partitioned_df.write.partitionBy(_PARTITION_COL).parquet(
            f"{self.path}/data/{folder}"
        )

        folders = {
            part_id: layers
            for part_id, layers in base.folders.items()
            if part_id not in replaced_partitions
        }
        for name in list_names(self.spark, f"{self.path}/data/{folder}"):
            if name.startswith(f"{_PARTITION_COL}="):
                part_id = int(name.removeprefix(f"{_PARTITION_COL}="))
                folders[part_id] = (
                    [*folders.get(part_id, ()), folder] if is_layer else [folder]
                )
        load_ids = deque([*base.load_ids, str(load_id)], self._remembered_loads)
        manifest = _Manifest(base.version + 1, list(load_ids), folders)
        manifest_json = json.dumps(asdict(manifest))
        write_text_atomic(
            self.spark, self._manifest_path(manifest.version), manifest_json
        )
        self._last_seen = manifest
        return True

    def _latest(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so no file listing is needed."""
        version, step = self._last_seen.version, 1
        while step:
            if exists(self.spark, self._manifest_path(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > self._last_seen.version:
            payload = json.loads(read_text(self.spark, self._manifest_path(version)))
            folders = {
                int(part_id): layers for part_id, layers in payload["folders"].items()
            }
            self._last_seen = _Manifest(version, payload["load_ids"], folders)
        return self._last_seen

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"
