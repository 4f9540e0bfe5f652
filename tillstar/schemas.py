"""Declared schemas, table contracts and dimension specs.

The retail schema is data handed to generic operators: the operators take key
and attribute lists as arguments, and this module says what they are for the
loyalty programme's tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()
AMOUNT = T.DecimalType(8, 2)


def struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# ---------------------------------------------------------------- operational tables

MERCHANTS = struct(
    ("id", LONG), ("company_name", STR), ("industry_category", STR), ("business_type", STR),
    ("username", STR), ("password", STR), ("created_at", TS), ("updated_at", TS),
)
OUTLETS = struct(
    ("id", LONG), ("shop_name", STR), ("shop_location", STR), ("company_id", LONG),
    ("created_at", TS), ("updated_at", TS),
)
OFFERS = struct(
    ("id", LONG), ("coupon_name", STR), ("description", STR), ("coupon_value", INT),
    ("points_required", INT), ("valid_start", DATE), ("valid_until", DATE), ("is_expired", BOOL),
    ("company_id", LONG), ("created_at", TS), ("updated_at", TS),
)
MEMBERS = struct(
    ("id", LONG), ("customer_uuid", STR), ("customer_name", STR), ("phone", INT), ("email", STR),
    ("username", STR), ("password", STR), ("gender", STR), ("age_group", STR), ("occupation", STR),
    ("income_level", STR), ("living_district", STR), ("created_at", TS), ("updated_at", TS),
)
PURCHASES = struct(
    ("id", LONG), ("transaction_date", TS), ("transaction_amount", AMOUNT), ("payment_method", STR),
    ("collect_point", BOOL), ("coupon_used", BOOL), ("coupon_id", LONG), ("customer_id", LONG),
    ("company_id", LONG), ("shop_id", LONG), ("created_at", TS), ("updated_at", TS),
)
COUPON_GRANTS = struct(
    ("id", LONG), ("coupon_id", LONG), ("coupon_uuid", STR), ("is_used", BOOL), ("customer_id", LONG),
    ("created_at", TS), ("updated_at", TS),
)
POINT_MOVES = struct(
    ("id", LONG), ("point_amount", INT), ("point_type", STR), ("transaction_date", TS),
    ("customer_id", LONG), ("created_at", TS), ("updated_at", TS),
)
CASE_REPORTS = struct(
    ("report_line", LONG), ("source_file", STR), ("as_of_date", STR), ("confirmed", STR),
    ("deaths", STR), ("nucleic_positive", STR), ("rapid_positive", STR), ("remark", STR),
)
EXPORT_FEED = struct(("feed_id", LONG), ("received_at", TS), ("payload", STR))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "merchants": MERCHANTS,
    "outlets": OUTLETS,
    "offers": OFFERS,
    "members": MEMBERS,
    "purchases": PURCHASES,
    "coupon_grants": COUPON_GRANTS,
    "point_moves": POINT_MOVES,
    "case_reports": CASE_REPORTS,
    "export_feed": EXPORT_FEED,
}

OPERATIONAL_TABLES = ("merchants", "outlets", "offers", "members", "purchases", "coupon_grants", "point_moves")


# ---------------------------------------------------------------- staging and star

# The 34 business columns of a staging row, in table order.
STAGING_BUSINESS = struct(
    ("company_id", LONG),
    ("transaction_year_month", STR), ("transaction_year", INT), ("transaction_month", INT),
    ("transaction_day", INT),
    ("transaction_amount", AMOUNT), ("payment_method", STR),
    ("collect_point_or_not", BOOL), ("coupon_used_or_not", BOOL),
    ("transaction_coupon_id", LONG), ("transaction_customer_id", LONG), ("shop_id", LONG),
    ("customer_gender", STR), ("customer_age_group", STR), ("customer_occupation", STR),
    ("customer_income_level", STR), ("customer_living_district", STR),
    ("company_name", STR), ("industry_category", STR), ("business_type", STR),
    ("shop_name", STR), ("shop_location", STR),
    ("coupon_name", STR), ("coupon_description", STR), ("coupon_value", INT), ("points_required", INT),
    ("coupon_valid_start", DATE), ("coupon_valid_until", DATE), ("coupon_is_expired_or_not", BOOL),
    ("coupon_company_id", LONG),
    ("coupon_created_year_month", STR), ("coupon_created_year", INT), ("coupon_created_month", INT),
    ("coupon_created_day", INT),
)
STAGING_COLUMNS = [f.name for f in STAGING_BUSINESS.fields]
STAGING = T.StructType([T.StructField("id", LONG, True)] + STAGING_BUSINESS.fields)

# The transactions analytics table has exactly the staging business columns.
ANALYTICS_TRANSACTIONS = STAGING_BUSINESS

FACT_COLUMNS = [
    "id", "transaction_amount", "payment_method", "collect_point_or_not", "coupon_used_or_not",
    "transaction_coupon_id", "transaction_customer_id", "company_id", "shop_id",
    "transaction_datetimes_id",
]


@dataclass(frozen=True)
class DimensionSpec:
    """A get-or-create dimension: natural key columns and first-row attributes.

    ``fact_column`` names the fact's foreign key to this dimension.  An
    attribute listed in ``company_attrs`` is not copied from staging; it holds
    the company dimension id of the first staged row's company (shops and
    coupons point at the company of the first purchase, not at the staged
    coupon company).
    """

    name: str
    table: str
    keys: tuple[str, ...]
    attrs: tuple[str, ...] = ()
    company_attrs: tuple[str, ...] = ()
    fact_column: str = ""


DIM_COMPANIES = DimensionSpec(
    "companies", "dim_companies", ("company_name",), ("industry_category", "business_type"),
    fact_column="company_id",
)
DIM_SHOPS = DimensionSpec(
    "shops", "dim_shops", ("shop_name", "shop_location"), company_attrs=("company_id",),
    fact_column="shop_id",
)
DIM_CUSTOMERS = DimensionSpec(
    "customers", "dim_customers",
    ("customer_gender", "customer_age_group", "customer_occupation", "customer_income_level",
     "customer_living_district"),
    fact_column="transaction_customer_id",
)
DIM_COUPONS = DimensionSpec(
    "coupons", "dim_coupons",
    ("coupon_name", "coupon_description", "coupon_value", "points_required", "coupon_valid_start",
     "coupon_valid_until"),
    ("coupon_is_expired_or_not",), company_attrs=("coupon_company_id",),
    fact_column="transaction_coupon_id",
)
DIM_DATES = DimensionSpec(
    "dates", "dim_transaction_datetimes",
    ("transaction_year_month", "transaction_year", "transaction_month", "transaction_day"),
    fact_column="transaction_datetimes_id",
)

# Load order: companies first, since shops and coupons store a company id.
DIMENSIONS = (DIM_COMPANIES, DIM_SHOPS, DIM_CUSTOMERS, DIM_COUPONS, DIM_DATES)

# What is kept of each completed load; ranges are NULL where a load has no such ids.
LOAD_LOG = struct(
    ("load_order", LONG), ("load_time", TS), ("staged_rows", LONG), ("staged_amount", T.DecimalType(18, 2)),
    ("first_id", LONG), ("last_id", LONG), ("first_purchase_id", LONG), ("last_purchase_id", LONG),
    *[(f"new_{spec.name}", LONG) for spec in DIMENSIONS],
)


# ---------------------------------------------------------------- daily statistics

# Headers of the downloaded daily-statistics CSV and the document field each one feeds.
CASE_CSV_HEADERS = {
    "As of date": "date",
    "Number of confirmed cases": "confirmed_cases",
    "Number of death cases": "death_cases",
    "Number of cases tested positive for SARS-CoV-2 virus by nucleic acid tests": "tested_positive_cases",
    "Number of cases tested positive for SARS-CoV-2 virus by rapid antigen tests": "rapid_tested_positive_cases",
}
CASE_COUNT_FIELDS = ("confirmed_cases", "death_cases", "tested_positive_cases", "rapid_tested_positive_cases")

STATS_TABLE = struct(
    ("_id", STR), ("date", STR), ("year_month", STR), ("confirmed_cases", LONG), ("death_cases", LONG),
    ("tested_positive_cases", LONG), ("rapid_tested_positive_cases", LONG),
)


# ---------------------------------------------------------------- table contracts


@dataclass(frozen=True)
class TableContract:
    """What the operational database enforces for one table.

    ``defaults`` maps a column to the value used when an insert omits it:
    ``"now"`` for the load time, ``"uuid"`` for a random UUID, or a literal.
    """

    table: str
    schema: T.StructType
    required: tuple[str, ...]
    references: dict[str, str] = field(default_factory=dict)
    max_length: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    key: str = "id"


_TIMES = {"created_at": "now", "updated_at": "now"}

CONTRACTS: dict[str, TableContract] = {
    "merchants": TableContract(
        "merchants", MERCHANTS, ("id", "company_name", "industry_category", "business_type"),
        max_length={c: 60 for c in ("company_name", "industry_category", "business_type", "username", "password")},
        defaults=dict(_TIMES),
    ),
    "outlets": TableContract(
        "outlets", OUTLETS, ("id", "shop_name", "shop_location", "company_id"),
        references={"company_id": "merchants"},
        max_length={"shop_name": 60, "shop_location": 60},
        defaults=dict(_TIMES),
    ),
    "offers": TableContract(
        "offers", OFFERS,
        ("id", "coupon_name", "description", "coupon_value", "points_required", "valid_start", "valid_until",
         "is_expired", "company_id"),
        references={"company_id": "merchants"},
        max_length={"coupon_name": 60, "description": 255},
        defaults={"is_expired": False, **_TIMES},
    ),
    "members": TableContract(
        "members", MEMBERS, ("id", "customer_name", "phone", "email"),
        max_length={c: 60 for c in ("customer_name", "email", "username", "password", "gender", "age_group",
                                    "occupation", "income_level", "living_district")},
        defaults={"customer_uuid": "uuid", **_TIMES},
    ),
    "purchases": TableContract(
        "purchases", PURCHASES,
        ("id", "transaction_date", "transaction_amount", "payment_method", "collect_point", "coupon_used",
         "company_id", "shop_id"),
        references={"company_id": "merchants", "shop_id": "outlets", "coupon_id": "offers",
                    "customer_id": "members"},
        max_length={"payment_method": 60},
        defaults={"collect_point": True, "coupon_used": False, **_TIMES},
    ),
    "coupon_grants": TableContract(
        "coupon_grants", COUPON_GRANTS, ("id", "coupon_id", "is_used", "customer_id"),
        references={"customer_id": "members"},
        defaults={"coupon_uuid": "uuid", "is_used": False, **_TIMES},
    ),
    "point_moves": TableContract(
        "point_moves", POINT_MOVES, ("id", "point_amount", "point_type", "transaction_date", "customer_id"),
        references={"customer_id": "members"},
        max_length={"point_type": 60},
        defaults={"transaction_date": "now", **_TIMES},
    ),
}


def warehouse_schemas() -> dict[str, T.StructType]:
    """Schemas of the staging, dimension and fact tables."""
    out: dict[str, T.StructType] = {
        "staging_transactions": T.StructType(STAGING.fields + [T.StructField("created_at", TS, True)]),
    }
    by_name = {f.name: f.dataType for f in STAGING_BUSINESS.fields}
    for spec in DIMENSIONS:
        cols = [("id", LONG)] + [(c, by_name[c]) for c in spec.keys + spec.attrs]
        cols += [(c, LONG) for c in spec.company_attrs]
        cols += [("created_at", TS), ("updated_at", TS)]
        out[spec.table] = struct(*cols)
    fact = [("id", LONG), ("transaction_amount", AMOUNT), ("payment_method", STR),
            ("collect_point_or_not", BOOL), ("coupon_used_or_not", BOOL)]
    fact += [(c, LONG) for c in FACT_COLUMNS[5:]]
    fact += [("created_at", TS)]
    out["fact_transactions_details"] = struct(*fact)
    return out
