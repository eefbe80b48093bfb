"""Similar names and overlapping intervals against brute force on small rows made up for the tests."""

import datetime as dt
import random
from collections import Counter

from starmart.operators.intervals import yearly_overlap_peaks
from starmart.operators.similar import similar_strings
from starmart.plans.audits import likely_duplicate_sales_people


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_pair_within_two_edits_is_found(spark):
    draw = random.Random(2)
    texts = {"".join(draw.choices("abé ", k=draw.randrange(0, 9))) for _ in range(160)} | {"", "x", "yz", "aaaaaaaa", "aaaaaaaaaa", "😀b", "éb"}
    rows = spark.createDataFrame([(t,) for t in [*texts, "x", None]], "name string")
    found = [tuple(r) for r in similar_strings(rows, "name").collect()]
    expected = {(a, b, distance(a, b)) for a in texts for b in texts if a < b and distance(a, b) <= 2}
    assert set(found) == expected and len(found) == len(expected)
    assert similar_strings(rows.limit(0), "name").count() == 0


def test_likely_duplicate_people(spark):
    # Invented names.
    people = [(1, "Anna", "Berg"), (2, " ANNA ", "\tBerg"), (3, "Ana", "Berg"), (4, "Anna", "Bergson"), (5, None, "Berg"), (6, "Änna", "Berg"),
              (7, "anna", "berg"), (8, "Otto", "Zahn")]
    rows = spark.createDataFrame(people, "sales_person_id long, first_name string, last_name string")
    found = [tuple(r) for r in likely_duplicate_sales_people(rows).collect()]
    same, near = [1, 2, 7], [3, 6]
    expected = {(a, b, 0) for a in same for b in same if a < b} | {(min(a, b), max(a, b), 1) for a in same for b in near} | {(3, 6, 2)}
    assert set(found) == expected and len(found) == len(expected)


def test_yearly_peaks(spark):
    draw, day = random.Random(3), dt.timedelta(1)
    rows = []
    for _ in range(200):
        start = dt.date(2015, 1, 1) + day * draw.randrange(900)
        rows.append((draw.choice([1, 1, 1, 2, None]), start, start + day * draw.choice([-1, 0, 3, 40, 500])))
    open_days, touched = Counter(), Counter()
    for who, start, end in rows:
        days = [start + day * k for k in range((end - start).days + 1)]
        open_days.update((who, d) for d in days)
        touched.update({(who, d.year) for d in days})
    expected = set()
    for who, year in touched:
        n, first = min((-n, d) for (w, d), n in open_days.items() if w == who and d.year == year)
        expected.add((who, year, -n, first, touched[who, year]))
    frame = spark.createDataFrame(rows, "who int, opened date, closed date")
    assert set(map(tuple, yearly_overlap_peaks(frame, "who", "opened", "closed").collect())) == expected
