"""Which version of something applies on which days, where validity periods overlap.

Versions are read in the order in which they begin.  A new one takes over from
the day it starts; the versions that still outlast it wait below it and apply
again once it has ended.  Only those are kept, so the sweep needs one pass and
holds a few rows at a time, however many versions one key has.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands for an open end; later than any date.
NEVER = 2**31 - 1


class Sweep:
    """The stretches of days on which each version of one key applies."""

    def __init__(self) -> None:
        self.open: list[tuple[int, int]] = []  # (last day, version), the applying one last
        self.day = 0
        self.found: list[list[int]] = []

    def advance(self, until: int) -> None:
        """Settle all days before ``until``."""
        while self.open and self.day < until:
            last, version = self.open[-1]
            stop = min(last, until - 1)
            if self.day <= stop:
                previous = self.found[-1] if self.found else None
                if previous and previous[2] == version and previous[1] == self.day - 1:
                    previous[1] = stop
                else:
                    self.found.append([self.day, stop, version])
                self.day = stop + 1
            if last < until:
                self.open.pop()

    def start(self, first: int, last: int, version: int) -> None:
        self.advance(first)
        while self.open and self.open[-1][0] <= last:
            self.open.pop()  # ends before the new version does, so it never applies again
        self.open.append((last, version))
        self.day = first


def version_timeline(versions: DataFrame, key: str, version: str) -> DataFrame:
    """``key``, ``valid_from``, ``valid_to`` and ``version`` for each unbroken stretch of days.

    ``versions`` has the dates ``valid_from`` and ``valid_to``, both included;
    a NULL ``valid_to`` never ends, and a version without a start or with an
    end before it covers no day.  On each day the version that began last
    applies, ties going to the largest ``version``; both it and the key are
    whole numbers.
    """
    days = versions.select(F.col(key).cast("long").alias(key), F.unix_date("valid_from").alias("first"),
                           F.coalesce(F.unix_date("valid_to"), F.lit(NEVER)).alias("last"),
                           F.col(version).cast("long").alias(version)).where("first <= last")
    # Of versions with the same days only one can apply: a busy key shrinks before it is moved.
    days = days.groupBy(key, "first", "last").agg(F.max(version).alias(version))
    in_order = days.repartition(key).sortWithinPartitions(key, "first", version)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, now = None, Sweep()

        def settled(keep: int) -> list[tuple]:
            """Stretches that are final; the last one may still grow."""
            done, now.found[:] = now.found[:len(now.found) - keep], now.found[len(now.found) - keep:]
            return [(current, first, last, number) for first, last, number in done]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 4
            kinds = pa.int64(), pa.int32(), pa.int32(), pa.int64()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                              [key, "first", "last", version])

        for batch in batches:
            out = []
            for owner, first, last, number in zip(*(column.to_pylist() for column in batch.columns)):
                if owner != current:
                    now.advance(NEVER + 1)
                    out += settled(0)
                    current, now = owner, Sweep()
                now.start(first, last, number)
            out += settled(min(1, len(now.found)))
            yield batch_of(out)
        now.advance(NEVER + 1)
        yield batch_of(settled(0))

    found = in_order.select(key, "first", "last", version).mapInArrow(
        sweep, f"`{key}` long, first int, last int, `{version}` long")
    return found.select(key, F.date_from_unix_date("first").alias("valid_from"),
                        F.when(F.col("last") != NEVER, F.date_from_unix_date("last")).alias("valid_to"), version)
