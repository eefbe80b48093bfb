"""Expose the warehouse to ad hoc SQL under fixed names.

The ten warehouse tables are registered as temporary views of their current
version.  The two yearly reports are SQL views over those names, so that
``SELECT * FROM total_yearly_sales`` re-evaluates the report on every read, over
whatever version of the tables is registered at that time.  Both reports sum by
ids before joining the names, so the joins see one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import WAREHOUSE_TABLES
from starmart.sources.warehouse import Warehouse


REPORT_VIEWS = {
    "total_yearly_sales": """
        SELECT s.calendar_year, c.country_name, g.segment_name,
               CAST(SUM(s.total) AS DECIMAL(38,4)) AS total_yearly_sales
        FROM (SELECT CAST(YEAR(sales_order_date) AS INT) AS calendar_year, country_id, segment_id,
                     SUM(sale_price) AS total
              FROM fact_sales GROUP BY 1, 2, 3) s
        LEFT JOIN dim_country c ON c.country_id = s.country_id
        LEFT JOIN dim_segment g ON g.segment_id = s.segment_id
        GROUP BY s.calendar_year, c.country_name, g.segment_name""",
    "total_yearly_kpi": """
        SELECT k.sales_year, c.country_name, g.segment_name,
               CAST(SUM(k.total) AS DECIMAL(38,4)) AS total_yearly_kpi
        FROM (SELECT sales_year, country_id, segment_id, SUM(kpi) AS total
              FROM fact_kpi GROUP BY 1, 2, 3) k
        LEFT JOIN dim_country c ON c.country_id = k.country_id
        LEFT JOIN dim_segment g ON g.segment_id = k.segment_id
        GROUP BY k.sales_year, c.country_name, g.segment_name""",
}


def register_views(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Register tables and reports; returns ``name, kind, rows`` per registered name."""
    tables = {name: wh.read(name) for name in WAREHOUSE_TABLES}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for name, text in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {text}")
    report_views = REPORT_VIEWS
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("name"), F.lit(kind).alias("kind"), F.col("rows").cast("bigint"))
        for n, kind in [(t, "table") for t in tables] + [(r, "report") for r in report_views]]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return spark.createDataFrame(out.collect(), out.schema)
