"""Customers with typing errors against comparing all pairs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hearthline import jobs
from hearthline.operators import matching
from tests.conftest import data_dir


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_groups(rows):
    """(survivor, size) per linked customer, from (customer_id, three texts), by comparing all pairs."""
    group = {r[0]: r[0] for r in rows}
    links = [(a[0], b[0]) for k, a in enumerate(rows) for b in rows[:k]
             if sum(abs(len(x) - len(y)) for x, y in zip(a[1:], b[1:])) <= 2 and sum(x != y for x, y in zip(a[1:], b[1:])) <= 2
             and sum(distance(x, y) for x, y in zip(a[1:], b[1:])) <= 2]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    return {c: (g, sizes[g]) for c, g in group.items() if sizes[g] > 1}


def found(rows):
    return {r.customer_id: (r.survivor_id, r.customers) for r in rows.collect()}


@pytest.mark.parametrize("crowd", [100, 3])
def test_planted_typing_errors(spark, crowd):
    # Made-up customers: half share a placeholder number or date, and some are entered again with up to three errors.
    draw = random.Random(crowd)

    def mistyped(text: str, letters: str) -> str:
        k = draw.randrange(len(text) + 1)
        return draw.choice([text[:k] + draw.choice(letters) + text[k:], text[:k] + text[k + 1:], text[:k] + draw.choice(letters) + text[k + 1:]])

    rows = []
    for k in range(90):
        ssn = draw.choice(["900-00-0000", f"9{draw.randrange(100):02}-{draw.randrange(100):02}-{draw.randrange(10000):04}"])
        born = draw.choice([dt.date(1900, 1, 1), dt.date(1950 + draw.randrange(50), 1 + draw.randrange(12), 1 + draw.randrange(28))])
        first, last = draw.choice(["Ann", "Zoë", "unknown"]), draw.choice(["Lee", "O'Neil", "unknown"])
        rows.append([ssn, first, last, born])
        for _ in range(draw.randrange(3)):
            again = list(rows[-1])
            for _ in range(draw.randrange(4)):
                at = draw.randrange(4)
                if at == 3:
                    again[3] = again[3].replace(day=draw.randrange(1, 29))
                else:
                    again[at] = mistyped(again[at], "019" if at == 0 else "aez ")
            rows.append(again)
    rows += [[None, "Ann", "Lee", dt.date(1950, 1, 1)], ["", "", " ", dt.date(1950, 1, 1)], ["x", " ", "", dt.date(1950, 1, 1)]]
    table = spark.createDataFrame([(1000 - k, *r) for k, r in enumerate(rows)],
                                  "customer_id long, ssn string, first_name string, last_name string, birth_date date")
    want = plain_groups([tuple(r) for r in matching.entries(table).collect()])
    assert found(matching.near_duplicate_customers(table, crowd)) == want and len(want) > 60


def test_stored_customers(spark):
    customers = jobs.Tables(spark, data_dir("sf0.001")).customer_info
    assert found(jobs.near_duplicate_customers(spark, data_dir("sf0.001"))) == plain_groups(
        [tuple(r) for r in matching.entries(customers).collect()])
    assert matching.near_duplicate_customers(customers.limit(0)).count() == 0
