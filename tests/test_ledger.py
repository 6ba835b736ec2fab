"""The ledger of processed messages, kept as ranges of offsets."""

import random

import pytest

from feedlake.session import work_dir
from feedlake.streaming import ledger
from feedlake.streaming.ledger import MessageLedger


def messages(spark, offsets, partition=0):
    return spark.createDataFrame([("t", partition, o, "x") for o in offsets], "topic string, partition int, offset long, value string")


def offsets(df):
    return sorted(r.offset for r in df.collect())


@pytest.mark.parametrize("block", [3, 100_000])
def test_every_message_counts_once(spark, monkeypatch, block):
    monkeypatch.setattr(ledger, "BLOCK", block)
    own, rng, seen = MessageLedger(work_dir(spark, "ledger")), random.Random(5), set()
    for batch_id in range(4):
        found = [rng.randrange(batch_id * 8, batch_id * 8 + 16) for _ in range(12)]
        for _ in range(2):  # each micro-batch is replayed once
            fresh = own.unseen(messages(spark, found), batch_id).persist()
            assert offsets(fresh) == sorted(set(found) - seen)
            own.record(fresh, batch_id)
            assert own.last_batch(spark) == batch_id
        seen |= set(found)
    assert offsets(own.unseen(messages(spark, range(40), 1), 4)) == list(range(40))


def test_size_depends_on_gaps_only(spark):
    own = MessageLedger(work_dir(spark, "ledger"))
    for batch_id, found in enumerate([range(0, 500), range(500, 900), range(950, 1000), range(900, 950), []]):
        own.record(messages(spark, found), batch_id)
    slot = own._before(spark, 5)
    assert [tuple(r) for r in own._ranges(spark, slot).collect()] == [("t", 0, 0, 999)] and own.last_batch(spark) == 4
