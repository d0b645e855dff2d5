from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from landloom.llm import sharding
from landloom.llm.sharding import write_shuffled_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import session_settings, collect_sorted_tuples

SMALL_BUCKETS = {"bucket_bytes": 40_000}


def test_writes_each_row_once_to_balanced_shards_with_contiguous_slots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "COPIES_PER_RUN", 70)
    monkeypatch.setattr("landloom.llm.running_totals.PARTS_PER_STRETCH", 3)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 20_000),
        *(prose(n, 5) for n in range(600)),
        *["the same row"] * 300,
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, [None, *range(610), *[7] * 300]),
        "slot",
        "held",
        "first",
    )
    docs_df = docs_df.selectExpr("*", "map('key', doc_id) AS tags")
    sharded_df = write_shuffled_shards(
        docs_df, str(tmp_path / "out"), 8, **SMALL_BUCKETS
    )

    assert collect_sorted_tuples(
        sharded_df, "doc_id", "text", "held"
    ) == collect_sorted_tuples(docs_df, "doc_id", "text", "held")
    positions = collect_sorted_tuples(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    assert max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    duplicate_counts = Counter(
        collect_sorted_tuples(sharded_df.filter("text = 'the same row'"), "shard")
    )
    assert (
        len(duplicate_counts) == 8
        and 20 < min(duplicate_counts.values()) <= max(duplicate_counts.values()) < 60
    )
    for file in tmp_path.glob("out/shard=*/*.parquet"):
        assert set(np.diff(pq.ParquetFile(file).read(["slot"])["slot"])) <= {1}


def test_shuffle_order_is_random_and_depends_only_on_seed(spark, tmp_path):
    docs_df = make_documents_df(spark, ["equal text"] * 2000)

    def shuffle_and_collect_ids(df, dir_name, seed):
        sharded_df = write_shuffled_shards(
            df, str(tmp_path / dir_name), 4, seed, **SMALL_BUCKETS
        )
        return [
            doc_id
            for *_, doc_id in collect_sorted_tuples(
                sharded_df, "shard", "slot", "doc_id"
            )
        ]

    baseline_ids = shuffle_and_collect_ids(docs_df, "first", 1)
    reseeded_ids = shuffle_and_collect_ids(docs_df, "reseeded", 2)
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr("landloom.operators.relational.MAX_BROADCAST_ROWS", 0)
        assert (
            shuffle_and_collect_ids(docs_df.repartition(5), "split otherwise", 1)
            == baseline_ids
        )
    for other_ids in (range(2000), reseeded_ids, np.roll(baseline_ids, 1)):
        assert abs(np.corrcoef(baseline_ids, other_ids)[0, 1]) < 0.08


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    positions = collect_sorted_tuples(
        write_shuffled_shards(
            make_documents_df(spark, ["a"] * count), str(tmp_path / "out"), 8
        ),
        "shard",
        "slot",
    )
    assert len(set(positions)) == count and all(
        0 <= shard < 8 and slot == 0 for shard, slot in positions
    )
