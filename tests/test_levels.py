"""Drill-down totals, shared customers, active runs and late orders equal plain counting."""

from __future__ import annotations

import os
import random
import time
from datetime import datetime
from itertools import combinations
from invoice_marts.operators import orders
from invoice_marts.streaming import late_orders


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def expected_events(rows):
    """Places each arriving order among the customer's earlier ones by sorting anew."""
    known, events = {}, set()
    for customer, invoice, at, start, arrival in sorted(rows, key=lambda r: (not r[3], r[4], r[1])):
        before = sorted(known.setdefault(customer, []))
        after = sorted([*before, (at, invoice)])
        place = after.index((at, invoice))
        if not start:
            events.add((customer, invoice, place + 1, len(before) - place, before[0][1] if before and not place else None))
        known[customer].append((at, invoice))
    return events


def test_many_late_orders_of_one_customer_are_placed_quickly():
    """Made-up orders: one customer has many, and each arrival comes before all known ones."""
    known = [(i, str(i)) for i in range(400_000, 800_000)]
    arrived = [(i, str(i)) for i in reversed(range(400_000))]
    start = time.process_time()
    placed = list(late_orders.place_arrivals(known, arrived))
    assert time.process_time() - start < 20
    assert placed == [(1, 400_000 + i, str(400_000 - i)) for i in range(400_000)]
