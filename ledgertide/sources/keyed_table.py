"""A merge-on-read table with one row per key. Load cost scales with the changes, not table size.

A load writes only its changed rows, as a new layer in the affected partitions, and readers take
each key from its latest layer. Id blocks are assigned to partitions round-robin and files are
sorted by id, so looking up a load's ids prunes all other partitions and most row groups.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, pmod, struct
from pyspark.sql.types import LongType, StructField, StructType

from ledgertide.sources.loaded_table import IncrementalTable, LoadId

# Maximum number of id ranges pushed down to Parquet; adjacent ranges are merged to fit.
MAX_ID_RANGES = 64

_LAYER_COL = "_layer"


class KeyedTable:
    """A keyed table stored at ``path``. The first of its ``keys`` must be a non-null integer id.

    ``ids_per_block`` and ``n_partitions`` must stay the same for the life of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        ids_per_block: int = 1,
        n_partitions: int = 16,
        remembered_loads: int | None = None,
    ) -> None:
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._id = col(keys[0])
        partition = pmod(floor(self._id / ids_per_block), n_partitions)
        layer_schema = StructType([*self.schema, StructField(_LAYER_COL, LongType())])
        self._layers = IncrementalTable(
            spark, path, layer_schema, partition, remembered_loads, keys[:1]
        )

    def has_load(self, load_id: LoadId) -> bool:
        """Return whether this load has already been committed."""
        return self._layers.has_load(load_id)

    def read(self, without: Sequence[str] = ()) -> DataFrame:
        """Return the latest row for each key, excluding the non-key columns in ``without``.

        Excluded columns are neither scanned nor shuffled, unlike columns dropped from the result.
        """
        return self._newest(self._layers.read().drop(*without)).drop(_LAYER_COL)

    def matching(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the latest rows matching ``df`` on a prefix of the keys. Reads ``df`` twice."""
        bounds_df = df.groupBy(self._layers.partition).agg(
            F.min(self._id), F.max(self._id)
        )
        bounds = sorted(
            (low, high, partition) for partition, low, high in bounds_df.collect()
        )
        step = len(bounds) // MAX_ID_RANGES + 1
        range_filters = [
            self._id.between(
                bounds[i][0], max(high for _, high, _ in bounds[i : i + step])
            )
            for i in range(0, len(bounds), step)
        ]
        candidates = self._layers.read({partition for *_, partition in bounds})
        candidates = candidates.where(reduce(or_, range_filters, lit(False)))
        matched = candidates.join(
            df.select(*join_keys).distinct(), list(join_keys), "left_semi"
        )
        return self._newest(matched).drop(_LAYER_COL)

    def upsert(self, load_id: LoadId, changes: DataFrame) -> bool:
        """Upsert the changes by key. Returns False if the load was already committed."""
        layer = changes.withColumn(
            _LAYER_COL, lit(self._layers.version() + 1).cast("bigint")
        )
        return self._layers.add_layer(load_id, layer, self._newest)

    def _newest(self, layers: DataFrame) -> DataFrame:
        data_cols = [name for name in layers.columns if name != _LAYER_COL]
        value_cols = [name for name in data_cols if name not in self.keys]
        latest_values = max_by(struct(*value_cols, _LAYER_COL), _LAYER_COL).alias(
            "_newest"
        )
        latest_df = (
            layers.groupBy(*self.keys)
            .agg(latest_values)
            .select(*self.keys, "_newest.*")
        )
        return latest_df.select(*data_cols, _LAYER_COL)
