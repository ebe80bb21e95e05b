"""Timed-out requests over two streams that stop, resume and run ahead of each other."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import T0, ts

from eventide.streaming.timeouts import watch_requests

SEND = "request_id long, master_id string, n int, worker_id string, sent_at timestamp"
REPLY = "request_id long, replied_at timestamp"
STAMP = pa.timestamp("us", tz="UTC")


class Log:
    """Sends and replies that land in two folders, watched after each landing."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.landed = spark, folder, 0
        for name in ("sends", "replies"):
            os.mkdir(f"{folder}/{name}")

    def land(self, sends=(), replies=()):
        self.landed += 1
        if sends:
            columns = {"request_id": [r for r, _ in sends], "master_id": ["m"] * len(sends), "n": pa.array([None] * len(sends), pa.int32()),
                       "worker_id": pa.array([None] * len(sends), pa.string()), "sent_at": pa.array([ts(T0 + t) for _, t in sends], STAMP)}
            pq.write_table(pa.table(columns), f"{self.folder}/sends/{self.landed}.parquet")
        if replies:
            columns = {"request_id": [r for r, _ in replies], "replied_at": pa.array([ts(T0 + t) for _, t in replies], STAMP)}
            pq.write_table(pa.table(columns), f"{self.folder}/replies/{self.landed}.parquet")
        streams = [self.spark.readStream.schema(s).parquet(f"{self.folder}/{name}") for name, s in (("sends", SEND), ("replies", REPLY))]
        self.watch = watch_requests(self.spark, *streams, f"{self.folder}/watch")
        return self

    def found(self, consumed=False):
        at = "cast(unix_millis(answered_at) - {} as int)".format(T0)
        rows = self.watch.timeouts(self.spark, consumed).selectExpr("request_id", at).collect()
        return Counter(map(tuple, rows))


def test_reported_while_outstanding_then_closed(spark, workdir):
    log = Log(spark, workdir).land(sends=[(1, 0), (2, 1000), (3, 2000)], replies=[(2, 900)])
    assert log.found() == Counter()
    assert log.found(consumed=True) == Counter([(1, None), (3, None)])
    # Reply 4 overtakes its request; it also shows that the second of request 1 is over.
    assert log.land(replies=[(4, 1001)]).found() == Counter([(1, None)])
    # Request 1 is delivered again, and 4 turns out to be answered in time.
    assert log.land(sends=[(1, 0), (4, 1)]).found() == Counter([(1, None)])
    assert log.land(replies=[(1, 9000), (1, 9000)]).found() == Counter([(1, 9000), (3, None)])
    assert log.land(sends=[(5, 9000)], replies=[(1, 9000), (3, 10_000)]).found() == Counter([(1, 9000), (3, 10_000)])
    assert log.found(consumed=True) == Counter([(1, 9000), (3, 10_000), (5, None)])


@pytest.mark.parametrize("seed", [1, 2])
def test_interleaving_does_not_change_the_result(spark, workdir, seed):
    draw = random.Random(seed)
    sends = [(i, i * 300) for i in range(60)]
    replies = sorted(((i, t + draw.choice([-5, 40, 1000, 1001, 7000])) for i, t in sends if draw.random() < 0.8), key=lambda r: r[1])
    answered = dict(replies)
    log, sent, replied = Log(spark, workdir), 0, 0
    while sent < len(sends) or replied < len(replies):
        more_sends, more_replies = draw.randint(0, 40), draw.randint(0, 40)
        log.land(sends[sent : sent + more_sends], replies[replied : replied + more_replies])
        sent, replied = sent + more_sends, replied + more_replies
    assert log.found(consumed=True) == Counter((i, answered.get(i)) for i, t in sends if answered.get(i, t + 1001) > t + 1000)
