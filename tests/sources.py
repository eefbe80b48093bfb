"""Write small source folders (one Parquet file per operational table) for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pyarrow as pa
import pyarrow.parquet as pq

MONEY = pa.decimal128(19, 4)
TS = pa.timestamp("us", tz="UTC")

SCHEMAS = {
    "country": [("country_id", pa.int64()), ("country_name", pa.string())],
    "segment": [("segment_id", pa.int64()), ("segment_name", pa.string())],
    "territory": [("region_id", pa.int64()), ("country_id", pa.int64()), ("segment_id", pa.int64())],
    "product": [("product_id", pa.int64()), ("product_name", pa.string())],
    "product_cost": [("product_cost_id", pa.int64()), ("product_id", pa.int64()), ("country_id", pa.int64()),
                     ("manufacturing_price", MONEY), ("rrp", MONEY)],
    "promotion": [("promotion_id", pa.int64()), ("product_id", pa.int64()), ("promotion_year", pa.int32()),
                  ("discount", pa.float32())],
    "sales_person": [("sales_person_id", pa.int64()), ("first_name", pa.string()), ("last_name", pa.string()),
                     ("gender", pa.string()), ("hire_date", pa.date32()), ("day_of_birth", pa.date32()),
                     ("days_of_leave", pa.int32()), ("days_of_sick_leave", pa.int32())],
    "sales_region": [("sales_region_id", pa.int64()), ("region_id", pa.int64()), ("sales_person_id", pa.int64())],
    "sales_kpi": [("kpi_id", pa.int64()), ("sales_person_id", pa.int64()), ("sales_region_id", pa.int64()),
                  ("sales_year", pa.int32()), ("kpi", MONEY)],
    "sales_order": [("sales_order_id", pa.int64()), ("sales_order_number", pa.string()),
                    ("sales_order_date", pa.date32()), ("sales_person_id", pa.int64()),
                    ("sales_region_id", pa.int64()), ("landed_at", TS)],
    "sales_order_line": [("line_item_id", pa.int64()), ("sales_order_id", pa.int64()), ("line_number", pa.int32()),
                         ("promotion_id", pa.int64()), ("product_id", pa.int64()), ("units_sold", pa.int16()),
                         ("sale_price", MONEY), ("landed_at", TS)],
}


def _value(v, typ):
    if v is None:
        return None
    if pa.types.is_decimal(typ):
        return decimal.Decimal(str(v)).quantize(decimal.Decimal("0.0001"))
    if pa.types.is_date(typ) and isinstance(v, str):
        return dt.date.fromisoformat(v)
    if pa.types.is_timestamp(typ) and isinstance(v, str):
        return dt.datetime.fromisoformat(v).replace(tzinfo=dt.timezone.utc)
    return v


def write_table(folder: str, name: str, rows: list[tuple], file_name: str | None = None) -> None:
    fields = SCHEMAS[name]
    schema = pa.schema(fields)
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    arrays = [pa.array([_value(v, t) for v in col], type=t) for col, (_, t) in zip(columns, fields)]
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_arrays(arrays, schema=schema), os.path.join(folder, file_name or f"{name}.parquet"))


def write_source(folder: str, tables: dict[str, list[tuple]]) -> str:
    for name in SCHEMAS:
        write_table(folder, name, tables.get(name, []))
    return folder
