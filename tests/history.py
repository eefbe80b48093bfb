"""A random, seeded landing history of orders and lines for load tests.

All names and amounts are made up.  The history covers a few weeks and includes
corrected lines, orders moved to another date or assignment, orders landing weeks
late, exact repeats, lines whose product has no cost or does not exist, a line with
no units, an order dated far in the future and lines whose order never lands.
"""

from __future__ import annotations

import datetime as dt
import random

from sources import write_source

MASTER = {
    "country": [(1, "Avalon"), (2, "Borduria"), (3, "AVALON"), (4, None)],
    "segment": [(1, "Retail"), (2, "Public")],
    "product": [(1, "Anvil"), (2, "Bolt"), (3, "Cog"), (4, "Dowel-extra-long")],
    "sales_person": [(1, "Ada", "Moss", "Female", "2010-01-04", "1980-05-06", 20, 3),
                     (2, "Ben", "Ng", None, None, None, None, None),
                     (3, "Cy", "Orr", "X", "2011-02-03", None, 1, 1)],
    "territory": [(1, 1, 1), (2, 2, 2), (3, 1, 2), (4, 7, 1)],
    "sales_region": [(10, 1, 1), (20, 2, 2), (30, 3, 3), (40, 4, 1), (50, 9, 2)],
    "product_cost": [(1, 1, 1, "3.5", 10), (2, 1, 2, 4, 11), (3, 2, 1, "0.3333", 1), (4, 2, 2, 5, 9),
                     (5, 3, 1, 2, 4), (6, 3, 1, "2.5", 4)],
    "promotion": [(0, None, None, None), (1, 1, 2016, 0.25), (2, 2, 2016, 0.125)],
    "sales_kpi": [(1, 1, 10, 2016, 100), (2, 2, 20, 2016, 200)],
}


def make_history(folder: str, seed: int, orders: int = 40, weeks: int = 7) -> str:
    rng = random.Random(seed)
    start = dt.datetime(2016, 3, 1, 9, 0)
    order_rows, line_rows = [], []
    line_id = 1000
    for oid in range(1, orders + 1):
        landed = start + dt.timedelta(hours=rng.randrange(0, weeks * 24 * 7))
        date = landed.date() - dt.timedelta(days=rng.choice([0, 0, 1, 2, 3, 40]))
        if rng.random() < 0.04:
            date = dt.date(2099, 1, 1)
        region = rng.choice([10, 10, 20, 30, 40, 50])
        person = rng.choice([1, 2, 3, None])
        row = (oid, f"SO{oid}", date.isoformat(), person, region, landed.isoformat())
        order_rows.append(row)
        if rng.random() < 0.15:
            order_rows.append(row)
        if rng.random() < 0.2:
            later = landed + dt.timedelta(hours=rng.randrange(1, 24 * 14))
            moved = date + dt.timedelta(days=rng.randrange(-5, 6))
            order_rows.append((oid, f"SO{oid}", moved.isoformat(), person, rng.choice([10, 20, 30]),
                               later.isoformat()))
        for n in range(1, rng.randrange(0, 5) + 1):
            line_id += 1
            l_landed = landed + dt.timedelta(minutes=rng.randrange(0, 600))
            product = rng.choice([1, 1, 2, 3, 4, 5])
            units = rng.choice([1, 2, 3, 5, None if rng.random() < 0.05 else 4])
            price = round(rng.uniform(1, 200), 2)
            promo = rng.choice([0, 0, 1, 2, None, 99])
            line = (line_id, oid, n, promo, product, units, price, l_landed.isoformat())
            line_rows.append(line)
            if rng.random() < 0.1:
                line_rows.append(line)
            if rng.random() < 0.2:
                fixed = l_landed + dt.timedelta(hours=rng.randrange(1, 24 * 20))
                line_rows.append((line_id, oid, n, promo, product, units, round(price * 1.1, 2), fixed.isoformat()))
    for k in range(3):
        line_id += 1
        line_rows.append((line_id, 10_000 + k, 1, 0, 1, 1, 10, (start + dt.timedelta(days=3 * k)).isoformat()))
    return write_source(folder, {**MASTER, "sales_order": order_rows, "sales_order_line": line_rows})
