"""Lines refused for want of a cost are loaded once it is there; all others stay as they are."""

import pytest

from history import make_history
from starmart.plans import pipeline, retry
from starmart.sources.tables import ParquetSource
from starmart.sources.warehouse import Warehouse


class FewerCosts(ParquetSource):
    """A source in which costs 1 and 5 are still missing. With cost 5, its product and country have two."""

    def raw(self, spark, name):
        rows = super().raw(spark, name)
        return rows.where("product_cost_id not in (1, 5)") if name == "product_cost" else rows


def contents(wh, *tables):
    return {t: sorted(map(str, wh.read(t).collect())) for t in tables or ("fact_sales", "fact_product_cost", retry.QUARANTINE)}


@pytest.fixture()
def refused(spark, tmp_path):
    source = make_history(str(tmp_path / "source"), seed=11, orders=80)
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    pipeline.initialise_warehouse(spark, wh, FewerCosts(source))
    retry.write_quarantine(spark, wh, FewerCosts(source))
    return source, wh


def test_supplied_costs_release_their_lines(spark, refused, tmp_path):
    source, wh = refused
    before = {r.line_item_id: r for r in wh.read("fact_sales").collect()}
    listed = {r.line_item_id: r.reason for r in wh.read(retry.QUARANTINE).collect()}
    result = {r.line_item_id: r for r in retry.retry_rejected_lines(spark, wh, source).collect()}

    fresh = Warehouse(spark, str(tmp_path / "fresh"))
    pipeline.initialise_warehouse(spark, fresh, source)
    right = {r.line_item_id: r for r in fresh.read("fact_sales").collect()}
    reasons = {r.line_item_id: r.reason for r in retry.write_quarantine(spark, fresh, source).collect()}
    fact = {r.line_item_id: r for r in wh.read("fact_sales").collect()}
    left = {r.line_item_id: r.reason for r in wh.read(retry.QUARANTINE).collect()}

    released = {k for k in listed if k in right}
    assert released and set(before) - set(right)  # some loaded lines would be refused now
    assert fact == before | {k: right[k] for k in released}
    assert left == {k: reasons[k] for k in listed if k not in right}
    assert {k: (r.first_reason, r.reason, r.sale_price, r.profit) for k, r in result.items()} == {
        k: (listed[k], None, right[k].sale_price, right[k].profit) if k in right else (listed[k], reasons[k], None, None)
        for k in listed}

    after = contents(wh)
    again = retry.retry_rejected_lines(spark, wh, source).collect()
    assert len(again) == len(left) and all(r.reason == r.first_reason for r in again)
    assert contents(wh) == after


def test_a_failed_retry_publishes_nothing(spark, refused, monkeypatch):
    source, wh = refused
    before = contents(wh)

    def fail(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(retry, "assert_valid", fail)
    with pytest.raises(RuntimeError, match="stopped"):
        retry.retry_rejected_lines(spark, wh, source)
    assert contents(wh) == before


def test_an_empty_quarantine_gives_no_rows(spark, refused):
    source, wh = refused
    pipeline._run(wh, lambda tx: tx.create_empty(retry.QUARANTINE, wh.read(retry.QUARANTINE).schema))
    before = contents(wh, "fact_sales")
    assert retry.retry_rejected_lines(spark, wh, source).count() == 0
    assert contents(wh, "fact_sales") == before
