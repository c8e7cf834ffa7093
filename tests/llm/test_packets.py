from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ratefold.llm import packets
from ratefold.llm.packets import Route, coalesce_arrays, make_records, unpack_records

ITEM_DTYPE = np.dtype([("goal", "i8"), ("number", "i4")])


def make_items(sender: int, count: int, n_buckets: int) -> np.ndarray:
    target_buckets = np.random.default_rng(sender).integers(-3, n_buckets, count)
    return make_records(
        ITEM_DTYPE, goal=target_buckets, number=sender * count + np.arange(count)
    )


@pytest.mark.parametrize("max_fan_out", [4, 8, 100])
def test_routes_each_record_to_its_bucket_exactly_once(spark, monkeypatch, max_fan_out):
    monkeypatch.setattr(packets, "MAX_FAN_OUT", max_fan_out)
    route = Route(ITEM_DTYPE, 60)
    sent = [make_items(sender, 50, 60) for sender in range(60)]
    packet_table = pa.concat_tables(
        pa.table(route.deal(items, items["goal"])) for items in sent
    )
    received = route.relayed(spark.createDataFrame(packet_table)).collect()
    actual = [
        (row.bucket, *item)
        for row in received
        for item in np.frombuffer(row.payload, ITEM_DTYPE)
    ]
    assert sorted(actual) == sorted(
        (bucket, bucket, item_id) for bucket, item_id in np.concatenate(sent)
    )


def test_bounds_fan_out_and_relay_skew_at_50k_buckets():
    route = Route(ITEM_DTYPE, 50_000)
    items = make_items(0, 60_000, 50_000)
    assert len(packets.deal(items, items["goal"])["bucket"]) > 30_000
    first_hop = pa.table(route.deal(items, items["goal"]))
    assert first_hop.num_rows <= 224
    # Each relay only receives records for a small, fixed set of target buckets.
    one_per_bucket = make_records(ITEM_DTYPE, goal=np.arange(50_000))
    relay_packets = pa.table(route.deal(one_per_bucket, one_per_bucket["goal"]))
    assert (
        max(
            len(unpack_records(relay_packets[i : i + 1], route._addressed))
            for i in range(224)
        )
        < 300
    )

    batches = (make_items(sender, 20, 50_000) for sender in range(5_000))
    group_sizes = Counter(
        route.deal(batch, batch["goal"])["bucket"][0] // 224 for batch in batches
    )
    assert len(group_sizes) == 224 and max(group_sizes.values()) < 2 * 5_000 / 224


def test_coalesce_arrays_preserves_all_records_in_order():
    batches = [
        *coalesce_arrays((np.arange(start, start + 3) for start in range(0, 15, 3)), 5)
    ]
    assert [len(batch) for batch in batches] == [6, 6, 3]
    assert np.concatenate(batches).tolist() == [*range(15)] and not [
        *coalesce_arrays([], 5)
    ]
