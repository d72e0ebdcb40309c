from threading import Barrier

from vestis.plans.context import OnDemand, Warehouse


def test_staging_tables_are_built_side_by_side():
    together = Barrier(2, timeout=20)
    warehouse = Warehouse(None, "")
    warehouse.stg = OnDemand(["orders", "lines"], lambda name: (together.wait(), name)[1])
    warehouse._prepare(["orders", "lines"], [])
    assert [warehouse.stg[name] for name in ("orders", "lines")] == ["orders", "lines"]
