"""Table specifications for the source system and the star-schema warehouse.

A ``TableSpec`` carries everything the loaders and the validators need to know about
one table: its typed schema, its key, the columns an upsert may overwrite, the
columns that must not be null, the name columns that must be unique, the maximum
lengths of string columns and the foreign keys.  Every reader binds columns by name
to these schemas; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
ID = T.LongType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    update_columns: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    references: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def insert_only_columns(self) -> list[str]:
        return [c for c in self.columns if c != self.key and c not in self.update_columns]


# ---------------------------------------------------------------------------
# Source tables (the operational system).  Orders and lines are landed copies
# carrying the time each version arrived.
# ---------------------------------------------------------------------------

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "country": _schema(("country_id", ID), ("country_name", T.StringType())),
    "segment": _schema(("segment_id", ID), ("segment_name", T.StringType())),
    "territory": _schema(("region_id", ID), ("country_id", ID), ("segment_id", ID)),
    "product": _schema(("product_id", ID), ("product_name", T.StringType())),
    "product_cost": _schema(
        ("product_cost_id", ID), ("product_id", ID), ("country_id", ID),
        ("manufacturing_price", MONEY), ("rrp", MONEY),
    ),
    "promotion": _schema(
        ("promotion_id", ID), ("product_id", ID), ("promotion_year", T.IntegerType()),
        ("discount", T.FloatType()),
    ),
    "sales_person": _schema(
        ("sales_person_id", ID), ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("gender", T.StringType()), ("hire_date", T.DateType()), ("day_of_birth", T.DateType()),
        ("days_of_leave", T.IntegerType()), ("days_of_sick_leave", T.IntegerType()),
    ),
    "sales_region": _schema(("sales_region_id", ID), ("region_id", ID), ("sales_person_id", ID)),
    "sales_kpi": _schema(
        ("kpi_id", ID), ("sales_person_id", ID), ("sales_region_id", ID),
        ("sales_year", T.IntegerType()), ("kpi", MONEY),
    ),
    "sales_order": _schema(
        ("sales_order_id", ID), ("sales_order_number", T.StringType()),
        ("sales_order_date", T.DateType()), ("sales_person_id", ID), ("sales_region_id", ID),
        ("landed_at", T.TimestampType()),
    ),
    "sales_order_line": _schema(
        ("line_item_id", ID), ("sales_order_id", ID), ("line_number", T.IntegerType()),
        ("promotion_id", ID), ("product_id", ID), ("units_sold", T.ShortType()),
        ("sale_price", MONEY), ("landed_at", T.TimestampType()),
    ),
}

SOURCE_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SOURCE_SCHEMAS.items()}

# Tables whose rows are landed versions of a record: the current version of a key
# is its row with the latest landing time.
VERSIONED_SOURCES = ("sales_order", "sales_order_line")
LANDED_AT = "landed_at"

# Staging tables hold source rows as extracted; landed versions lose their landing time.
STAGE_TABLES: dict[str, str] = {
    "stage_sales_person": "sales_person",
    "stage_region": "territory",
    "stage_sales_region": "sales_region",
    "stage_product_cost": "product_cost",
    "stage_promotion": "promotion",
    "stage_kpi": "sales_kpi",
    "stage_sales_order": "sales_order",
    "stage_sales_order_line": "sales_order_line",
}


def stage_schema(stage_name: str) -> T.StructType:
    source = SOURCE_SCHEMAS[STAGE_TABLES[stage_name]]
    return T.StructType([f for f in source.fields if f.name != LANDED_AT])


# ---------------------------------------------------------------------------
# Warehouse tables
# ---------------------------------------------------------------------------

FACT_SALES_COLUMNS = (
    "line_item_id", "date_order_id", "sales_order_date", "country_id", "segment_id",
    "sales_person_id", "product_id", "product_cost_id", "promotion_id", "sales_order_id",
    "line_number", "units_sold", "sale_price", "profit",
)

DIM_DATE = TableSpec(
    name="dim_date",
    schema=_schema(
        ("date_id", T.IntegerType()), ("full_date", T.DateType()),
        ("day_number_of_week", T.IntegerType()),
        ("english_day_name", T.StringType()), ("spanish_day_name", T.StringType()),
        ("french_day_name", T.StringType()), ("german_day_name", T.StringType()),
        ("day_name_abbr", T.StringType()), ("month_number", T.IntegerType()),
        ("english_month_name", T.StringType()), ("spanish_month_name", T.StringType()),
        ("french_month_name", T.StringType()), ("german_month_name", T.StringType()),
        ("month_name_abbr", T.StringType()), ("calendar_year", T.IntegerType()),
        ("calendar_quarter", T.IntegerType()), ("calendar_semester", T.IntegerType()),
    ),
    key="date_id",
    update_columns=(
        "full_date", "day_number_of_week", "english_day_name", "spanish_day_name",
        "french_day_name", "german_day_name", "day_name_abbr", "month_number",
        "english_month_name", "spanish_month_name", "french_month_name", "german_month_name",
        "month_name_abbr", "calendar_year", "calendar_quarter", "calendar_semester",
    ),
    required=(
        "full_date", "day_number_of_week", "english_day_name", "spanish_day_name",
        "french_day_name", "german_day_name", "day_name_abbr", "month_number",
        "english_month_name", "spanish_month_name", "french_month_name", "german_month_name",
        "month_name_abbr", "calendar_year", "calendar_quarter", "calendar_semester",
    ),
    unique=("full_date",),
    lengths={
        "english_day_name": 10, "spanish_day_name": 10, "french_day_name": 10,
        "german_day_name": 10, "day_name_abbr": 3, "english_month_name": 10,
        "spanish_month_name": 10, "french_month_name": 10, "german_month_name": 10,
        "month_name_abbr": 3,
    },
)

DIM_COUNTRY = TableSpec(
    name="dim_country",
    schema=_schema(("country_id", ID), ("country_name", T.StringType())),
    key="country_id",
    update_columns=("country_name",),
    required=("country_name",),
    unique=("country_name",),
    lengths={"country_name": 28},
)

DIM_SEGMENT = TableSpec(
    name="dim_segment",
    schema=_schema(("segment_id", ID), ("segment_name", T.StringType())),
    key="segment_id",
    update_columns=("segment_name",),
    required=("segment_name",),
    unique=("segment_name",),
    lengths={"segment_name": 28},
)

DIM_PRODUCT = TableSpec(
    name="dim_product",
    schema=_schema(("product_id", ID), ("product_name", T.StringType())),
    key="product_id",
    update_columns=("product_name",),
    required=("product_name",),
    unique=("product_name",),
    lengths={"product_name": 12},
)

DIM_SALES_PERSON = TableSpec(
    name="dim_sales_person",
    schema=SOURCE_SCHEMAS["sales_person"],
    key="sales_person_id",
    update_columns=(
        "first_name", "last_name", "gender", "hire_date", "day_of_birth", "days_of_leave",
        "days_of_sick_leave",
    ),
    required=("first_name", "last_name"),
    lengths={"first_name": 32, "last_name": 32, "gender": 10},
)

DIM_PROMOTION = TableSpec(
    name="dim_promotion",
    schema=SOURCE_SCHEMAS["promotion"],
    key="promotion_id",
    update_columns=("product_id", "promotion_year", "discount"),
    references=(ForeignKey("product_id", "dim_product", "product_id"),),
)

FACT_SALES_REGION = TableSpec(
    name="fact_sales_region",
    schema=_schema(("sales_region_id", ID), ("country_id", ID), ("segment_id", ID), ("sales_person_id", ID)),
    key="sales_region_id",
    update_columns=("sales_person_id",),
    references=(
        ForeignKey("country_id", "dim_country", "country_id"),
        ForeignKey("segment_id", "dim_segment", "segment_id"),
        ForeignKey("sales_person_id", "dim_sales_person", "sales_person_id"),
    ),
)

FACT_KPI = TableSpec(
    name="fact_kpi",
    schema=_schema(
        ("kpi_id", ID), ("sales_person_id", ID), ("country_id", ID), ("segment_id", ID),
        ("sales_year", T.IntegerType()), ("kpi", MONEY),
    ),
    key="kpi_id",
    update_columns=("sales_person_id", "sales_year", "kpi"),
    required=("sales_year", "kpi"),
    references=(
        ForeignKey("sales_person_id", "dim_sales_person", "sales_person_id"),
        ForeignKey("country_id", "dim_country", "country_id"),
        ForeignKey("segment_id", "dim_segment", "segment_id"),
    ),
)

FACT_PRODUCT_COST = TableSpec(
    name="fact_product_cost",
    schema=_schema(
        ("product_cost_id", ID), ("country_id", ID), ("product_id", ID),
        ("manufacturing_price", MONEY), ("rrp", MONEY),
    ),
    key="product_cost_id",
    update_columns=("manufacturing_price", "rrp"),
    required=("manufacturing_price", "rrp"),
    references=(
        ForeignKey("country_id", "dim_country", "country_id"),
        ForeignKey("product_id", "dim_product", "product_id"),
    ),
)

FACT_SALES = TableSpec(
    name="fact_sales",
    schema=_schema(
        ("line_item_id", ID), ("date_order_id", T.IntegerType()), ("sales_order_date", T.DateType()),
        ("country_id", ID), ("segment_id", ID), ("sales_person_id", ID), ("product_id", ID),
        ("product_cost_id", ID), ("promotion_id", ID), ("sales_order_id", ID),
        ("line_number", T.IntegerType()), ("units_sold", T.ShortType()), ("sale_price", MONEY),
        ("profit", MONEY),
    ),
    key="line_item_id",
    update_columns=(
        "date_order_id", "sales_order_date", "sales_person_id", "product_id", "product_cost_id",
        "promotion_id", "line_number", "units_sold", "sale_price", "profit",
    ),
    required=("sales_order_date", "sales_order_id", "line_number", "units_sold", "sale_price", "profit"),
    references=(
        ForeignKey("date_order_id", "dim_date", "date_id"),
        ForeignKey("country_id", "dim_country", "country_id"),
        ForeignKey("segment_id", "dim_segment", "segment_id"),
        ForeignKey("sales_person_id", "dim_sales_person", "sales_person_id"),
        ForeignKey("product_id", "dim_product", "product_id"),
        ForeignKey("product_cost_id", "fact_product_cost", "product_cost_id"),
        ForeignKey("promotion_id", "dim_promotion", "promotion_id"),
    ),
)

WAREHOUSE_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        DIM_DATE, DIM_COUNTRY, DIM_SEGMENT, DIM_PRODUCT, DIM_SALES_PERSON, DIM_PROMOTION,
        FACT_SALES_REGION, FACT_KPI, FACT_PRODUCT_COST, FACT_SALES,
    )
}

# The sales fact is stored as one folder of files per order year.
PARTITIONED_BY_YEAR = {"fact_sales": "sales_order_date"}

# Rejected rows keep the source columns plus the reason they were refused.
REASON = "reason"
