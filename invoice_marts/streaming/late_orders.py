"""A feed of orders that arrive late, with what each changes in its customer's history.

Every customer's known orders are kept in Spark's keyed streaming state between batches. An
arriving order is placed among them at once, so neither earlier lines nor the state of other
customers are read again. State and progress are saved with the stream's checkpoint: after a
stop the stream goes on with the same state, and no event is lost or repeated.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import TimerValues

from invoice_marts.operators.orders import order_rollup

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

ARRIVAL_SCHEMA = "customer_id string, invoice string, order_timestamp timestamp_ntz, known boolean, arrival long"
EVENT_SCHEMA = (
    "customer_id string, invoice string, customer_order_number long, renumbered_orders long, relabelled_invoice string"
)


class OrderHistory(StatefulProcessor):
    """Places each arriving order of a customer among the orders known by then.

    Orders that are ``known`` from the start give no event. The others arrive in the order of
    ``arrival``, then of their invoice. State holds one entry per customer and batch with the
    orders that it brought, so a batch adds one entry and never rewrites the customer's
    history. A batch brings the orders of one customer at a time into memory.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._orders = handle.getListState("orders", "order_timestamps array<timestamp_ntz>, invoices array<string>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timer_values: TimerValues) -> Iterator[Row]:
        # Texts compare by code point, like the numbering of orders.
        stored = {order for entry in self._orders.get() for order in zip(*entry)}
        known, arriving = set(), []
        for row in rows:
            order = (row.order_timestamp, row.invoice)
            if order in stored:
                continue
            if row.known:
                known.add(order)
            else:
                arriving.append((row.arrival, row.invoice, order))
        # An order that comes again counts where it came first.
        arrived = [order for order in dict.fromkeys(order for *_, order in sorted(arriving)) if order not in known]
        if known or arrived:
            times, invoices = zip(*known, *arrived)
            self._orders.appendList([(list(times), list(invoices))])
        for (_, invoice), event in zip(arrived, place_arrivals(sorted(stored | known), arrived)):
            yield Row(customer_id=key[0], invoice=invoice, customer_order_number=event[0], renumbered_orders=event[1],
                      relabelled_invoice=event[2])

    def close(self) -> None:
        pass


def place_arrivals(known: list[tuple], arrived: list[tuple]) -> Iterator[tuple[int, int, str | None]]:
    """Per arriving order its number, how many orders it renumbers, and the invoice it relabels.

    ``known`` is sorted, ``arrived`` in the order of arrival. Earlier arrivals are counted in a
    Fenwick tree over the sorted orders, so the time hardly grows with a customer's history.
    """
    rank = {order: i for i, order in enumerate(sorted(arrived), 1)}
    tree = [0] * (len(arrived) + 1)
    first = known[0] if known else None
    for seen, order in enumerate(arrived):
        place, i = bisect_left(known, order), rank[order] - 1
        while i:
            place += tree[i]
            i &= i - 1
        i = rank[order]
        while i < len(tree):
            tree[i] += 1
            i += i & -i
        yield place + 1, len(known) + seen - place, first[1] if first and not place else None
        if not place:
            first = order


def order_arrivals(lines: DataFrame, late_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """The orders of both deliveries with ``ARRIVAL_SCHEMA``, those of ``lines`` known from the start.

    The others arrive with the first receipt of their invoice; those without one come last.
    """
    loaded, late = order_rollup(lines), order_rollup(late_lines)
    first = receipts.groupBy("invoice").agg(F.min("receipt_id").alias("receipt_id"))
    return (
        loaded.withColumn("known", F.lit(True))
        .unionByName(late.withColumn("known", F.lit(False)))
        .groupBy("customer_id", "invoice")
        .agg(F.min("order_timestamp").alias("order_timestamp"), F.max("known").alias("known"))
        .join(first, "invoice", "left")
        .select("customer_id", "invoice", "order_timestamp", "known",
                F.coalesce("receipt_id", F.lit(2**63 - 1)).alias("arrival"))
    )


def order_events(arrivals: DataFrame) -> DataFrame:
    """One event per arriving order of a stream with ``ARRIVAL_SCHEMA``."""
    return arrivals.groupBy("customer_id").transformWithState(
        statefulProcessor=OrderHistory(), outputStructType=EVENT_SCHEMA, outputMode="Append", timeMode="None"
    )


def follow_order_events(spark: SparkSession, arrivals: str, events: str, checkpoint: str) -> DataFrame:
    """Process all files of arriving orders under ``arrivals``; return every event so far.

    Events are appended as Parquet by Spark's file sink, which records them with the stream's
    progress, so each is written exactly once.
    """
    before = spark.conf.get(STATE_STORE_SETTING)
    spark.conf.set(STATE_STORE_SETTING, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (
            order_events(spark.readStream.schema(ARRIVAL_SCHEMA).parquet(arrivals))
            .writeStream.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(events, format="parquet")
        )
    finally:
        spark.conf.set(STATE_STORE_SETTING, before)
    query.awaitTermination()
    return spark.read.schema(EVENT_SCHEMA).parquet(events)
