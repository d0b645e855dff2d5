"""Idempotent Parquet sinks that apply each micro-batch exactly once, even when Spark replays it."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landloom.operators.relational import join_lookup
from landloom.sources import files
from landloom.sources.namespace import Namespace, conform_to_schema, create_literal_df
from landloom.sources.scratch import cached
from landloom.sources.tables import Table

# Once a shard reaches this many appends, the next append compacts it.
MAX_APPENDS = 8

# The rows a batch writes, the shards to overwrite, and the shards to append to.
ShardUpdate = tuple[DataFrame, list[int], list[int]]


@dataclass(frozen=True)
class ShardedTable:
    """A table partitioned by ``shard``, a BIGINT expression of its key. Any Parquet reader sees its current rows.

    Batch 0 overwrites the table. Later batches read only the affected shards, write their update once to a staging
    directory, and then move it into place. A replayed batch reuses the staged update and only completes the moves, so
    a crash at any point neither loses rows nor merges a batch twice. A table derived from another table's existing
    rows must therefore commit each batch before that upstream table does.
    """

    namespace: Namespace
    table: Table
    shard: Column

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame before the first batch."""
        if not self.namespace.has(self.table):
            return create_literal_df(self.namespace.spark, [], self.table.schema)
        return self.namespace.read_back(self.table)

    def shards(self) -> list[int]:
        """List the IDs of the existing shards."""
        names = files.children(self.namespace.spark, self.namespace.path(self.table))
        return [
            int(name.removeprefix("shard="))
            for name in names
            if name.startswith("shard=")
        ]

    def read_shards(self, shards: Iterable[int]) -> DataFrame:
        """Read the given shards without listing the others."""
        spark = self.namespace.spark
        shard_dirs = [
            shard_dir
            for shard_dir in map(self._folder, shards)
            if files.exists(spark, shard_dir)
        ]
        return spark.read.schema(self.table.schema).parquet(*shard_dirs)

    def earlier(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the existing rows that match ``keys_df``, using all of its columns as the join key."""
        if batch_id == 0:
            return self.read_shards([]).limit(0)
        return join_lookup(
            self.read_shards(self._shards_of(keys_df)), keys_df, keys_df.columns, "semi"
        )

    def combine(
        self,
        batch_id: int,
        changes: DataFrame,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert a batch's partial results into the table. ``merge_fn`` merges all rows that share a ``key``."""

        @contextmanager
        def prepare_update() -> Iterator[ShardUpdate]:
            with cached(changes):
                keys_df = changes.select(*key)
                with self._replacement(
                    batch_id,
                    keys_df,
                    lambda existing_df: merge_fn(existing_df.unionByName(changes)),
                ) as update:
                    yield update

        self._commit(batch_id, changes, prepare_update)

    def replace(self, batch_id: int, keys_df: DataFrame, rows: DataFrame) -> None:
        """Delete the existing rows that match ``keys_df`` on all of its columns, and insert ``rows``."""
        self._commit(
            batch_id,
            rows,
            lambda: self._replacement(batch_id, keys_df, lambda existing_df: rows),
        )

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append rows as new files, periodically compacting each shard to keep its file count bounded."""

        @contextmanager
        def prepare_update() -> Iterator[ShardUpdate]:
            affected_shards = self._shards_of(rows)
            shards_to_compact = [
                shard
                for shard in affected_shards
                if self._state(shard).get("appends", 0) >= MAX_APPENDS
            ]
            yield self.read_shards(shards_to_compact).unionByName(
                rows
            ), shards_to_compact, sorted(set(affected_shards) - set(shards_to_compact))

        self._commit(batch_id, rows, prepare_update)

    @contextmanager
    def _replacement(
        self,
        batch_id: int,
        keys_df: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
    ) -> Iterator[ShardUpdate]:
        """Yield an update that rewrites only the shards with changed rows."""
        with cached(self.earlier(batch_id, keys_df)) as existing_df, cached(
            conform_to_schema(update_fn(existing_df), self.table)
        ) as updated_df:
            changed_shards = self._shards_of(
                updated_df.exceptAll(existing_df).union(
                    existing_df.exceptAll(updated_df)
                )
            )
            unmatched_df = join_lookup(
                self.read_shards(changed_shards), keys_df, keys_df.columns, "anti"
            )
            yield unmatched_df.unionByName(
                updated_df.filter(self.shard.isin(changed_shards))
            ), changed_shards, []

    def _commit(
        self,
        batch_id: int,
        first: DataFrame,
        prepare_update: Callable[[], AbstractContextManager[ShardUpdate]],
    ) -> None:
        spark = self.namespace.spark
        staging_dir = f"{self.namespace.root}/_staging/{self.table.name}"
        if batch_id == 0:
            files.write_json(spark, f"{staging_dir}.json", {})
            self._write(first, self.namespace.path(self.table))
            return
        manifest = files.read_json(spark, f"{staging_dir}.json")
        if manifest.get("batch_id") != batch_id:
            with prepare_update() as (update_df, replaced, extended):
                self._write(update_df, staging_dir)
            for shard in replaced:
                files.write_json(
                    spark,
                    f"{staging_dir}/shard={shard}/_state.json",
                    {"batch_id": batch_id},
                )
            manifest = {
                "batch_id": batch_id,
                "replaced": replaced,
                "extended": extended,
            }
            files.write_json(spark, f"{staging_dir}.json", manifest)
        self._publish(staging_dir, **manifest)

    def _publish(
        self, staging_dir: str, batch_id: int, replaced: list[int], extended: list[int]
    ) -> None:
        spark = self.namespace.spark
        for shard in replaced:
            if self._state(shard).get("batch_id") != batch_id:
                files.swap_directories(
                    spark, f"{staging_dir}/shard={shard}", self._folder(shard)
                )
        for shard in extended:
            for name in files.children(spark, f"{staging_dir}/shard={shard}"):
                files.move(
                    spark,
                    f"{staging_dir}/shard={shard}/{name}",
                    f"{self._folder(shard)}/{name}",
                )
            append_count = self._state(shard).get("appends", 0) + 1
            files.write_json(
                spark, f"{self._folder(shard)}/_state.json", {"appends": append_count}
            )

    def _write(self, df: DataFrame, path: str) -> None:
        """Write rows partitioned by shard, with few files per shard. Rebalancing splits large shards across tasks."""
        sharded_df = (
            conform_to_schema(df, self.table)
            .withColumn("shard", self.shard)
            .hint("rebalance", "shard")
        )
        sharded_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("shard").parquet(path)

    def _shards_of(self, rows: DataFrame) -> list[int]:
        return rows.select(F.collect_set(self.shard)).first()[0]

    def _folder(self, shard: int) -> str:
        return f"{self.namespace.path(self.table)}/shard={shard}"

    def _state(self, shard: int) -> dict:
        return files.read_json(
            self.namespace.spark, f"{self._folder(shard)}/_state.json"
        )


class IncrementalTable(ABC):
    """Base class for an output table that is updated one micro-batch at a time.

    The streaming checkpoint and any ``state`` tables are stored in the output table's namespace, so a new instance on
    the same namespace resumes where the previous one stopped.
    """

    def __init__(self, output: ShardedTable):
        self.output = output
        self.state = Namespace(
            output.namespace.spark, f"{output.namespace.root}/_state"
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table."""

    def read(self) -> DataFrame:
        """Read the table as of the last applied batch."""
        return self.output.read()

    def start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start the streaming query, passing ``trigger_options`` to Spark's trigger (default: one batch per minute)."""
        checkpoint_dir = (
            f"{self.output.namespace.root}/_checkpoints/{self.output.table.name}"
        )
        writer = stream_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", checkpoint_dir
        )
        return writer.trigger(
            **trigger_options or {"processingTime": "1 minute"}
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()
