"""Reports over the loaded warehouse.

Each report takes the warehouse tables as DataFrames and returns an unordered
DataFrame.  Sums of money stay exact decimals.  Where a report labels many fact rows
with a few names, it first sums by the fact's ids (a partial aggregate before any
shuffle) and joins the small dimensions afterwards, so the join touches one row per
group instead of one per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import calendar_year, full_name, ratio
from starmart.functions.calendar_names import LANGUAGES
from starmart.operators.sampling import group_median, stratified_sample

EXACT = "decimal(38,4)"


def _names(df: DataFrame, country: DataFrame, segment: DataFrame) -> DataFrame:
    """Add country and segment names by id; a missing id or row gives a null name."""
    c = country.select("country_id", "country_name")
    s = segment.select("segment_id", "segment_name")
    return df.join(c, "country_id", "left").join(s, "segment_id", "left")


def total_yearly_sales(sales: DataFrame, country: DataFrame, segment: DataFrame) -> DataFrame:
    """Exact sales by order year, country name and segment name; null names group."""
    by_ids = sales.groupBy(calendar_year("sales_order_date").alias("calendar_year"), "country_id", "segment_id").agg(
        F.sum("sale_price").alias("s"))
    named = _names(by_ids, country, segment)
    return named.groupBy("calendar_year", "country_name", "segment_name").agg(
        F.sum("s").cast(EXACT).alias("total_yearly_sales"))


def total_yearly_kpi(kpi: DataFrame, country: DataFrame, segment: DataFrame) -> DataFrame:
    """Exact targets by target year, country name and segment name; null names group."""
    by_ids = kpi.groupBy("sales_year", "country_id", "segment_id").agg(F.sum("kpi").alias("k"))
    named = _names(by_ids, country, segment)
    return named.groupBy("sales_year", "country_name", "segment_name").agg(
        F.sum("k").cast(EXACT).alias("total_yearly_kpi"))


def yearly_profit_by_country_segment(sales: DataFrame, country: DataFrame, segment: DataFrame) -> DataFrame:
    """Sales, profit, units, lines and margin by order year, country and segment name."""
    by_ids = sales.groupBy(calendar_year("sales_order_date").alias("calendar_year"), "country_id", "segment_id").agg(
        F.sum("sale_price").alias("s"), F.sum("profit").alias("p"), F.sum("units_sold").alias("u"),
        F.count(F.lit(1)).alias("n"))
    named = _names(by_ids, country, segment)
    out = named.groupBy("calendar_year", "country_name", "segment_name").agg(
        F.sum("s").cast(EXACT).alias("total_sales"), F.sum("p").cast(EXACT).alias("total_profit"),
        F.sum("u").cast("bigint").alias("units"), F.sum("n").cast("bigint").alias("lines"))
    return out.withColumn("margin", ratio("total_profit", "total_sales"))


def yearly_sales_vs_kpi(sales_report: DataFrame, kpi_report: DataFrame) -> DataFrame:
    """Both yearly reports side by side; a missing side counts 0; null names match."""
    s = sales_report.select(F.col("calendar_year").alias("year"), "country_name", "segment_name",
                            F.col("total_yearly_sales").alias("total_sales"))
    k = kpi_report.select(F.col("sales_year").alias("year"), F.col("country_name").alias("k_country"),
                          F.col("segment_name").alias("k_segment"), F.col("total_yearly_kpi").alias("total_kpi"))
    k = k.withColumnRenamed("year", "k_year")
    j = s.join(k, (F.col("year") == F.col("k_year")) & F.col("country_name").eqNullSafe(F.col("k_country"))
               & F.col("segment_name").eqNullSafe(F.col("k_segment")), "full_outer")
    zero = F.lit(0).cast(EXACT)
    out = j.select(
        F.coalesce("year", "k_year").cast("int").alias("year"),
        F.when(F.col("year").isNotNull(), F.col("country_name")).otherwise(F.col("k_country")).alias("country_name"),
        F.when(F.col("year").isNotNull(), F.col("segment_name")).otherwise(F.col("k_segment")).alias("segment_name"),
        F.coalesce(F.col("total_sales").cast(EXACT), zero).alias("total_sales"),
        F.coalesce(F.col("total_kpi").cast(EXACT), zero).alias("total_kpi"),
    )
    return out.withColumn("attainment", ratio("total_sales", "total_kpi"))


def year_over_year_growth(sales_report: DataFrame) -> DataFrame:
    """Each yearly sales row with the previous year's total of the same names."""
    prior = sales_report.select(
        (F.col("calendar_year") + 1).alias("p_year"), F.col("country_name").alias("p_country"),
        F.col("segment_name").alias("p_segment"), F.col("total_yearly_sales").alias("prior_sales"))
    j = sales_report.join(prior, (F.col("calendar_year") == F.col("p_year"))
                          & F.col("country_name").eqNullSafe(F.col("p_country"))
                          & F.col("segment_name").eqNullSafe(F.col("p_segment")), "left")
    return j.select(
        "calendar_year", "country_name", "segment_name", F.col("total_yearly_sales").cast(EXACT).alias("total_yearly_sales"),
        F.col("prior_sales").cast(EXACT).alias("prior_sales"),
        F.when(F.col("prior_sales") != 0,
               (F.col("total_yearly_sales") - F.col("prior_sales")).cast("double") / F.col("prior_sales").cast("double"))
        .alias("growth"))


def yearly_sales_forecast(sales_report: DataFrame, first_year: int = 2013, last_year: int = 2018) -> DataFrame:
    """Least-squares line through each name pair's yearly totals, projected one year on.

    The fit uses the closed-form sums (n, Σx, Σy, Σxy, Σx²), so it is one aggregate."""
    pts = sales_report.where(F.col("calendar_year").between(first_year, last_year)).select(
        "country_name", "segment_name", F.col("calendar_year").cast("double").alias("x"),
        F.col("total_yearly_sales").cast("double").alias("y"))
    # Centre the years to keep the sums well conditioned.
    centre = (first_year + last_year) / 2.0
    pts = pts.withColumn("x", F.col("x") - F.lit(centre))
    agg = pts.groupBy("country_name", "segment_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"))
    agg = agg.where(F.col("n") >= 2)
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx"))
    out = agg.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    return out.select(
        "country_name", "segment_name", F.col("n").cast("int").alias("years"), "slope",
        (F.col("intercept") + F.col("slope") * F.lit(2019 - centre)).alias("forecast_2019"))


def salesperson_kpi_attainment(sales: DataFrame, kpi: DataFrame, sales_person: DataFrame) -> DataFrame:
    """Each salesperson's yearly sales (by the order's salesperson) against targets."""
    s = sales.groupBy("sales_person_id", calendar_year("sales_order_date").alias("year")).agg(
        F.sum("sale_price").alias("total_sales"))
    k = kpi.groupBy(F.col("sales_person_id").alias("k_person"), F.col("sales_year").alias("k_year")).agg(
        F.sum("kpi").alias("total_kpi"))
    j = s.join(k, F.col("sales_person_id").eqNullSafe(F.col("k_person")) & (F.col("year") == F.col("k_year")), "full_outer")
    zero = F.lit(0).cast(EXACT)
    out = j.select(
        F.when(F.col("year").isNotNull(), F.col("sales_person_id")).otherwise(F.col("k_person")).alias("sales_person_id"),
        F.coalesce("year", "k_year").cast("int").alias("year"),
        F.coalesce(F.col("total_sales").cast(EXACT), zero).alias("total_sales"),
        F.coalesce(F.col("total_kpi").cast(EXACT), zero).alias("total_kpi"))
    people = sales_person.select("sales_person_id", "first_name", "last_name")
    out = out.join(people, "sales_person_id", "left")
    return out.select("sales_person_id", "year", "first_name", "last_name", "total_sales", "total_kpi",
                      ratio("total_sales", "total_kpi").alias("attainment"))


def top_products_by_profit(sales: DataFrame, product: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most profitable products per order year and country (ties: lower id)."""
    per = sales.groupBy(calendar_year("sales_order_date").alias("calendar_year"), "country_id", "product_id").agg(
        F.sum("profit").alias("total_profit"), F.sum("units_sold").alias("units"))
    w = Window.partitionBy("calendar_year", "country_id").orderBy(F.col("total_profit").desc(), F.col("product_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    out = ranked.join(product.select("product_id", "product_name"), "product_id", "left")
    return out.select("calendar_year", "country_id", F.col("rank").cast("int"), "product_id", "product_name",
                      F.col("total_profit").cast(EXACT).alias("total_profit"), F.col("units").cast("bigint"))


def top_salespeople_by_sales(sales: DataFrame, top: int = 20) -> DataFrame:
    """Salespeople ranked by yearly sales (dense rank), with their share of the year.

    Year totals are a grouped aggregate joined back (one row per year), and the rank
    filter lets Spark keep only the top rows of each year before the shuffle."""
    year = calendar_year("sales_order_date").alias("calendar_year")
    per = sales.groupBy(year, "sales_person_id").agg(F.sum("sale_price").alias("total_sales"))
    years = sales.groupBy(calendar_year("sales_order_date").alias("calendar_year")).agg(
        F.sum("sale_price").alias("year_sales"))
    order = Window.partitionBy("calendar_year").orderBy(F.col("total_sales").desc())
    ranked = (per.where(F.col("sales_person_id").isNotNull())
              .withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= top))
    return ranked.join(years, "calendar_year").select(
        "calendar_year", "sales_person_id", F.col("total_sales").cast(EXACT).alias("total_sales"),
        F.col("rank").cast("int"), ratio("total_sales", "year_sales").alias("share"))


def running_yearly_sales(sales: DataFrame) -> DataFrame:
    """Daily sales per country with the running total within each calendar year."""
    daily = sales.groupBy("country_id", "sales_order_date").agg(F.sum("sale_price").alias("day_sales"))
    w = (Window.partitionBy("country_id", F.year("sales_order_date")).orderBy("sales_order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("country_id", "sales_order_date", F.col("day_sales").cast(EXACT).alias("day_sales"),
                        F.sum("day_sales").over(w).cast(EXACT).alias("running_sales"))


def sales_subtotals_rollup(sales: DataFrame) -> DataFrame:
    """Totals by (year, country, segment), (year, country), (year) and overall.

    ``level`` tells a subtotal from a null id in the data."""
    year = calendar_year("sales_order_date").alias("calendar_year")
    out = sales.rollup(year, "country_id", "segment_id").agg(
        F.sum("sale_price").cast(EXACT).alias("total_sales"), F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0))
    return out.select(level.cast("int").alias("level"), "calendar_year", "country_id", "segment_id",
                      "total_sales", F.col("lines").cast("bigint"))


def sales_by_year_pivot(sales: DataFrame, years=range(2013, 2019)) -> DataFrame:
    """One row per country with a sales column per year of ``years``."""
    years = list(years)
    by_year = sales.groupBy("country_id", calendar_year("sales_order_date").alias("y")).agg(F.sum("sale_price").alias("s"))
    cols = [F.sum(F.when(F.col("y") == y, F.col("s"))).cast(EXACT).alias(f"y{y}") for y in years]
    return by_year.groupBy("country_id").agg(*cols)


def promotion_uplift(sales: DataFrame, promotion: DataFrame) -> DataFrame:
    """Promoted against other sales per product and year, with that year's discount."""
    promoted = F.col("promotion_id").isNotNull() & (F.col("promotion_id") != 0)
    per = sales.groupBy("product_id", calendar_year("sales_order_date").alias("calendar_year")).agg(
        F.coalesce(F.sum(F.when(promoted, F.col("units_sold"))), F.lit(0)).cast("bigint").alias("promoted_units"),
        F.coalesce(F.sum(F.when(~promoted, F.col("units_sold"))), F.lit(0)).cast("bigint").alias("plain_units"),
        F.coalesce(F.sum(F.when(promoted, F.col("sale_price"))), F.lit(0)).cast(EXACT).alias("promoted_sales"),
        F.coalesce(F.sum(F.when(~promoted, F.col("sale_price"))), F.lit(0)).cast(EXACT).alias("plain_sales"))
    promo = promotion.where(F.col("product_id").isNotNull() & F.col("promotion_year").isNotNull()).groupBy(
        "product_id", F.col("promotion_year").alias("calendar_year")).agg(F.first("discount").alias("discount"),
                                                                          F.count(F.lit(1)).alias("n"))
    out = per.join(promo, ["product_id", "calendar_year"], "left")
    return out.select("product_id", "calendar_year", "promoted_units", "plain_units", "promoted_sales", "plain_sales",
                      F.when(F.col("n") == 1, F.col("discount")).alias("discount"))


def product_margin_summary(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Lifetime lines, units, sales, profit, margin and loss lines per product."""
    per = sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("sale_price").cast(EXACT).alias("total_sales"), F.sum("profit").cast(EXACT).alias("total_profit"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"))
    out = per.join(product.select("product_id", "product_name"), "product_id", "left")
    return out.select("product_id", "product_name", F.col("lines").cast("bigint"), "units", "total_sales",
                      "total_profit", ratio("total_profit", "total_sales").alias("margin"),
                      F.col("loss_lines").cast("bigint"))


def negative_profit_lines(sales: DataFrame) -> DataFrame:
    """Lines sold below their manufacturing cost, with the unit price."""
    return sales.where(F.col("profit") < 0).select(
        "line_item_id", "sales_order_id", "product_id", "country_id", "sales_order_date", "units_sold",
        "sale_price", "profit", ratio("sale_price", "units_sold").alias("unit_price"))


def price_outlier_lines(sales: DataFrame, factor: float = 10.0) -> DataFrame:
    """Lines whose unit price is over ``factor`` times, or under 1/``factor`` of, the
    product's median unit price (mean of the middle two for an even count).

    The median is exact but never ranks a whole product in one task: one product
    may be on a large share of all lines (see :func:`group_median`)."""
    priced = sales.where(F.col("units_sold") > 0).select(
        "line_item_id", "product_id",
        (F.col("sale_price").cast("double") / F.col("units_sold").cast("double")).alias("unit_price"))
    medians = group_median(priced, "product_id", "unit_price").withColumnRenamed("median", "median_unit_price")
    j = priced.join(medians, "product_id")
    out = j.where((F.col("unit_price") > F.col("median_unit_price") * factor)
                  | (F.col("unit_price") < F.col("median_unit_price") / factor))
    return out.select("line_item_id", "product_id", "unit_price", "median_unit_price",
                      (F.col("unit_price") / F.col("median_unit_price")).alias("ratio"))


def product_cost_spread(costs: DataFrame) -> DataFrame:
    """Per product: countries costed, min/max/mean cost, highest RRP and max/min ratio."""
    priced = costs.where(F.col("manufacturing_price").isNotNull())
    out = priced.groupBy("product_id").agg(
        F.count_distinct("country_id").alias("countries"), F.min("manufacturing_price").alias("min_cost"),
        F.max("manufacturing_price").alias("max_cost"),
        F.avg(F.col("manufacturing_price").cast("double")).alias("avg_cost"), F.max("rrp").alias("max_rrp"))
    return out.select("product_id", F.col("countries").cast("bigint"), "min_cost", "max_cost", "avg_cost", "max_rrp",
                      ratio("max_cost", "min_cost").alias("spread"))


def sales_with_calendar(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    cal = dim_date
    return sales.join(cal, F.col("date_order_id") == F.col("date_id"), "inner")


def monthly_sales_by_language(sales: DataFrame, dim_date: DataFrame, country: DataFrame,
                              language: str = "english") -> DataFrame:
    """Monthly sales per country name, with month names in a calendar language."""
    language = language.strip().lower()
    if language not in LANGUAGES:
        raise ValueError(f"unknown language {language!r}; expected one of {', '.join(LANGUAGES)}")
    by_ids = sales.groupBy("date_order_id", "country_id").agg(F.sum("sale_price").alias("s"))
    cal = (dim_date.select("date_id", "calendar_year", "month_number",
                                             F.col(f"{language}_month_name").alias("month_name")))
    j = by_ids.join(cal, F.col("date_order_id") == F.col("date_id"))
    j = j.join(country.select("country_id", "country_name"), "country_id", "left")
    return j.groupBy("calendar_year", "month_number", "month_name", "country_name").agg(
        F.sum("s").cast(EXACT).alias("total_sales")).select(
        "calendar_year", "month_number", "month_name", "country_name", "total_sales")


def sales_by_weekday(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sales and line counts by calendar year and day of the week (Sunday is 1)."""
    by_day = sales.groupBy("date_order_id").agg(F.sum("sale_price").alias("s"), F.count(F.lit(1)).alias("n"))
    cal = dim_date.select("date_id", "calendar_year", "day_number_of_week", "english_day_name")
    j = by_day.join(cal, F.col("date_order_id") == F.col("date_id"))
    return j.groupBy("calendar_year", "day_number_of_week", "english_day_name").agg(
        F.sum("s").cast(EXACT).alias("total_sales"), F.sum("n").cast("bigint").alias("lines"))


def quarterly_semester_sales(sales: DataFrame, dim_date: DataFrame, segment: DataFrame) -> DataFrame:
    """Sales by calendar year, semester and quarter per segment name."""
    by_ids = sales.groupBy("date_order_id", "segment_id").agg(F.sum("sale_price").alias("s"))
    cal = dim_date.select("date_id", "calendar_year", "calendar_semester", "calendar_quarter")
    j = by_ids.join(cal, F.col("date_order_id") == F.col("date_id"))
    j = j.join(segment.select("segment_id", "segment_name"), "segment_id", "left")
    return j.groupBy("calendar_year", "calendar_semester", "calendar_quarter", "segment_name").agg(
        F.sum("s").cast(EXACT).alias("total_sales"))


def missing_year_targets(sales: DataFrame, kpi: DataFrame, promotion: DataFrame) -> DataFrame:
    """Order years with loaded sales but no loaded targets or no loaded promotions."""
    lines = sales.groupBy(calendar_year("sales_order_date").alias("calendar_year")).agg(
        F.count(F.lit(1)).alias("sales_lines"))
    k = kpi.groupBy(F.col("sales_year").alias("calendar_year")).agg(F.count(F.lit(1)).alias("kpi_rows"))
    p = promotion.where(F.col("promotion_year").isNotNull()).groupBy(
        F.col("promotion_year").alias("calendar_year")).agg(F.count(F.lit(1)).alias("promotion_rows"))
    j = lines.join(k, "calendar_year", "left").join(p, "calendar_year", "left")
    out = j.select("calendar_year", F.col("sales_lines").cast("bigint"),
                   F.coalesce("kpi_rows", F.lit(0)).cast("bigint").alias("kpi_rows"),
                   F.coalesce("promotion_rows", F.lit(0)).cast("bigint").alias("promotion_rows"))
    return out.where((F.col("kpi_rows") == 0) | (F.col("promotion_rows") == 0))


def duplicate_kpi_targets(kpis: DataFrame) -> DataFrame:
    """Assignment-years with two or more targets, which double count in the KPI report."""
    g = kpis.groupBy("sales_region_id", "sales_year").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("kpi_id")).alias("kpi_ids"),
        F.sum("kpi").cast(EXACT).alias("total_kpi"))
    return g.where(F.col("n") > 1).select("sales_region_id", "sales_year", "kpi_ids", "total_kpi")


def sales_star(sales: DataFrame, dim_date: DataFrame, country: DataFrame, segment: DataFrame, product: DataFrame,
               sales_person: DataFrame, promotion: DataFrame, product_cost: DataFrame) -> DataFrame:
    """Every sales fact row labelled with all its dimension attributes (left joins)."""
    out = sales.join(country.select("country_id", "country_name"), "country_id", "left")
    out = out.join(segment.select("segment_id", "segment_name"), "segment_id", "left")
    out = out.join(product.select("product_id", "product_name"), "product_id", "left")
    out = out.join(sales_person.select("sales_person_id", full_name("first_name", "last_name").alias("full_name")),
                   "sales_person_id", "left")
    out = out.join(promotion.select("promotion_id", "discount"), "promotion_id", "left")
    out = out.join(product_cost.select("product_cost_id", "manufacturing_price", "rrp"), "product_cost_id", "left")
    return out.select("line_item_id", "sales_order_date", calendar_year("sales_order_date").alias("calendar_year"),
                      "country_name", "segment_name", "product_name", "full_name", "discount", "units_sold",
                      "sale_price", "profit", "manufacturing_price", "rrp")


def kpi_star(kpi: DataFrame, country: DataFrame, segment: DataFrame, sales_person: DataFrame) -> DataFrame:
    """Every KPI row with country, segment and salesperson names (left joins)."""
    out = kpi.join(country.select("country_id", "country_name"), "country_id", "left")
    out = out.join(segment.select("segment_id", "segment_name"), "segment_id", "left")
    out = out.join(sales_person.select("sales_person_id", full_name("first_name", "last_name").alias("full_name")),
                   "sales_person_id", "left")
    return out.select("kpi_id", "sales_year", "country_name", "segment_name", "full_name", "kpi")


def sample_sales_lines(sales: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible audit sample: exactly max(1, round(fraction * n)) lines of each
    (order year, country) stratum of n lines, chosen by a seeded hash."""
    strata = sales.withColumn("_year", calendar_year("sales_order_date"))
    return stratified_sample(strata, ["_year", "country_id"], fraction, seed, "line_item_id").drop("_year")


def approx_distinct_products_by_country(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct products per order year and country, from mergeable HLL
    sketches (exact for small counts, a fraction of a percent off for large ones)."""
    return sales.groupBy(calendar_year("sales_order_date").alias("calendar_year"), "country_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_k)).cast("bigint").alias("products"))


def approx_sale_price_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sale price per country;
    each is an actual sale price whose rank is within 1/accuracy of the target."""
    q = sales.groupBy("country_id").agg(F.percentile_approx("sale_price", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("country_id", *[F.col("q")[i].cast("decimal(19,4)").alias(n)
                                    for i, n in enumerate(("p50", "p90", "p99"))])


def calendar_gaps_in_facts(sales: DataFrame, calendar_start: dt.date, calendar_end: dt.date) -> DataFrame:
    """Order dates with loaded lines that a calendar from ``calendar_start`` to ``calendar_end`` would lack."""
    day = F.col("sales_order_date")
    outside = sales.where((day < F.lit(calendar_start)) | (day > F.lit(calendar_end)))
    # Summing per order first spreads a busy day over many tasks.
    orders = outside.groupBy("sales_order_date", "sales_order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sale_price").alias("s"))
    return orders.groupBy("sales_order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("n").alias("lines"), F.sum("s").cast(EXACT).alias("total_sales"))


def sales_change_drivers(sales: DataFrame) -> DataFrame:
    """Year-over-year change of each country's sales, split into new products, lost products, volume and price.

    Each product's yearly totals count once as their own year and once as the year before the next, so the two
    years meet in a grouped sum instead of a join.  For a product sold in both years, volume is valued at the
    earlier average price; without positive units in both years the whole change is a price effect.
    """
    yearly = sales.groupBy("country_id", calendar_year("sales_order_date").alias("year"), "product_id").agg(
        F.sum("sale_price").cast(EXACT).alias("s"), F.sum("units_sold").alias("u"))
    roles = yearly.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_ago"))
    now, before = F.col("_ago") == 0, F.col("_ago") == 1
    both = roles.groupBy("country_id", (F.col("year") + F.col("_ago")).alias("calendar_year"), "product_id").agg(
        F.max(F.when(now, F.col("s"))).alias("s1"), F.max(F.when(now, F.col("u"))).alias("u1"),
        F.max(F.when(before, F.col("s"))).alias("s0"), F.max(F.when(before, F.col("u"))).alias("u0"))
    s1, s0, u1, u0 = (F.col(c) for c in ("s1", "s0", "u1", "u0"))
    kept = s1.isNotNull() & s0.isNotNull()
    at_old_price = F.when((u1 > 0) & (u0 > 0), s0.cast("double") / u0)
    volume = F.when(kept, F.coalesce((u1 - u0) * at_old_price, F.lit(0.0)))
    price = F.when(kept, F.coalesce(s1.cast("double") - u1 * at_old_price, (s1 - s0).cast("double")))

    def exact(total) -> Column:
        return F.coalesce(total, F.lit(0)).cast(EXACT)

    parts = both.groupBy("country_id", "calendar_year").agg(
        F.count("s1").alias("_now"), F.count("s0").alias("_before"),
        (exact(F.sum("s1")) - exact(F.sum("s0"))).cast(EXACT).alias("sales_change"),
        exact(F.sum(F.when(s0.isNull(), s1))).alias("new_products"),
        exact(-F.sum(F.when(s1.isNull(), s0))).alias("lost_products"),
        F.coalesce(F.sum(volume), F.lit(0.0)).alias("volume_effect"),
        F.coalesce(F.sum(price), F.lit(0.0)).alias("price_effect"))
    return parts.where("_now > 0 and _before > 0").drop("_now", "_before")


def list_price_realisation(sales: DataFrame, product_cost: DataFrame, promotion: DataFrame) -> DataFrame:
    """Sales per year and country against the recommended retail price, before and after promotion discounts.

    A missing discount counts as none, and one above 1 is a percentage.  Lines are summed per cost and promotion
    before they meet those tables."""
    summed = sales.groupBy(calendar_year("sales_order_date").alias("calendar_year"), "country_id", "product_cost_id",
                           "promotion_id").agg(F.sum("units_sold").cast("decimal(18,0)").alias("units"),
                                               F.sum("sale_price").alias("s"))
    priced = summed.join(product_cost.select("product_cost_id", "rrp"), "product_cost_id", "left").join(
        promotion.select("promotion_id", "discount"), "promotion_id", "left")
    listed = F.col("units") * F.col("rrp")
    d = F.coalesce(F.col("discount").cast("double"), F.lit(0.0))
    d = F.when(d > 1, d / 100).otherwise(d)
    out = priced.groupBy("calendar_year", "country_id").agg(
        F.sum(listed).cast(EXACT).alias("list_sales"),
        F.sum(listed.cast("double") * (1 - d)).alias("discounted_sales"),
        F.sum("s").cast(EXACT).alias("total_sales"))
    return out.withColumn("realisation", ratio("total_sales", "discounted_sales"))


def products_bought_together(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, with their lift over chance.

    A product counts once per order.  Pairs are formed inside one order's few products and counted before they are
    shuffled, so a product that is in very many orders needs no task of its own."""
    baskets = sales.groupBy("sales_order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    orders = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    first = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    pairs = first.select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")).where(
        F.col("orders_together") >= min_orders)
    pairs = pairs.join(orders.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a").join(
        orders.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
    total = sales.agg(F.count_distinct("sales_order_id").alias("_all"))
    lift = F.col("orders_together") * F.col("_all").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.crossJoin(total).select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
