"""Names that move between the ids of a lookup dimension."""

import pytest

from starmart.operators.merge import ACTION, SAME
from starmart.plans.load import load_lookup
from starmart.schema import DIM_COUNTRY, REASON

CASES = {
    "own name stays": ({3: "Bar", 5: "Foo"}, {3: "foo", 5: "Foo"}, {3: "Bar", 5: "Foo"}, {3: "duplicate_name"}),
    "swap": ({1: "A", 2: "B"}, {1: "B", 2: "A"}, {1: "B", 2: "A"}, {}),
    "chain": ({1: "A", 2: "B", 3: "C"}, {1: "B", 2: "C", 3: "D"}, {1: "B", 2: "C", 3: "D"}, {}),
    "blocked chain": ({i: f"n{i}" for i in range(1, 8)}, {**{i: f"n{i + 1}" for i in range(1, 7)}, 7: None, 8: "n1"},
                      {i: f"n{i}" for i in range(1, 8)}, {**{i: "name_still_held" for i in (1, 2, 3, 4, 5, 6, 8)}, 7: "null_name"}),
    "unstaged keeps": ({1: "A", 2: "B"}, {2: "a ", 3: "B"}, {1: "A", 2: "B"}, {2: "duplicate_name", 3: "name_still_held"}),
}


@pytest.mark.parametrize("case", CASES)
def test_names_move(spark, case):
    loaded, stage, expected, refused = CASES[case]
    frame = lambda rows: spark.createDataFrame(list(rows.items()), DIM_COUNTRY.schema)
    result = load_lookup(frame(stage), DIM_COUNTRY, frame(loaded), insert_only=False)
    after = {r[0]: r[1] for r in result.rows().collect()}
    assert after == expected
    assert {r[0]: r[REASON] for r in result.rejects.collect()} == refused
    again = load_lookup(frame(stage), DIM_COUNTRY, frame(after), insert_only=False)
    assert {r[0]: r[1] for r in again.rows().collect()} == after
    assert all(r[ACTION] == SAME for r in again.table.collect() if r[0] in stage and r[0] not in refused)
