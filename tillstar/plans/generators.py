"""Synthetic member and purchase tables of any size.

Members carry weighted demographics; purchases come from merchant profiles
that differ only in company id and in their coupon and outlet ranges.  The
output is typed like the live tables it stands in for, so it can feed the
contract checks and the warehouse load.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.generate import (gen_bool, gen_choice, gen_constant, gen_int, gen_person, gen_timestamp,
                                  gen_weighted, generate_table, uniform)
from ..sources.tables import stored_schema

# Member demographics and their weights, as the loyalty programme's sample data specifies them.
GENDERS = (["male", "female"], [3, 7])
AGE_GROUPS = (["20s or below", "30s", "40s", "50s", "60s or above"], [1, 4, 3, 1, 1])
OCCUPATIONS = (["student", "housewife", "office work", "hospitality", "technical", "logistic"], [1, 2, 3, 2, 1, 1])
INCOME_LEVELS = (["under 10,000", "10,001 - 20,000", "20,001 - 30,000", "30,000 - 40,000", "above 40,000"],
                 [2, 2, 4, 1, 1])
# The 17 living-district labels, equally likely.
DISTRICTS = [
    "islands district", "kwai tsing district", "north district", "sai kung district", "sha tin district",
    "tai po district", "tsuen wan district", "yuen long district", "kowloon city district",
    "kwun tong district", "sham shui po district", "wong tai sin district", "yau tsim wong district",
    "central and western district", "eastern district", "southern district", "wan chai district",
]
MEMBER_PHONE = 98765432
EMAIL_DOMAIN = "example.com"

# Our own word lists for invented names.
FIRST_NAMES = ["Avery", "Bao", "Chun", "Dara", "Elin", "Fai", "Gwen", "Hoi", "Ivo", "Jia", "Kit", "Lam", "Mei",
               "Nam", "Oren", "Pak", "Quin", "Rui", "Sum", "Tao", "Uma", "Vic", "Wing", "Xin", "Yan", "Zoe"]
LAST_NAMES = ["Au", "Brook", "Cheung", "Dale", "Everett", "Fung", "Grove", "Ho", "Ip", "Kwok", "Leung", "Mak",
              "Ng", "Orr", "Poon", "Quill", "Rowe", "Siu", "Tang", "Vale", "Wong", "Yip"]

# Purchase ranges shared by every merchant profile.
PAYMENT_METHODS = ["cash", "octopus", "credit card", "支付寶"]
PURCHASE_TIME = (dt.datetime(2022, 1, 1, 9, 0, 0), dt.datetime(2023, 1, 31, 22, 0, 0))
AMOUNT_RANGE = (40, 1399)
CUSTOMER_RANGE = (1, 1102)
COUPON_USE_RATE = 0.8


@dataclass(frozen=True)
class MerchantProfile:
    company_id: int
    coupons: tuple[int, int]
    shops: tuple[int, int]


# The two merchant profiles of the sample purchase data.
PROFILES = (MerchantProfile(1, (1, 8), (1, 8)), MerchantProfile(2, (9, 17), (9, 16)))


def generate_members(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` members with ids 1..n; same ``n`` and ``seed`` give the same rows."""
    name, email = gen_person(FIRST_NAMES, LAST_NAMES, seed, EMAIL_DOMAIN)
    return generate_table(spark, n, {
        "customer_name": name,
        "phone": gen_constant(MEMBER_PHONE).cast("int"),
        "email": email,
        "gender": gen_weighted(*GENDERS, uniform(seed, "gender")),
        "age_group": gen_weighted(*AGE_GROUPS, uniform(seed, "age_group")),
        "occupation": gen_weighted(*OCCUPATIONS, uniform(seed, "occupation")),
        "income_level": gen_weighted(*INCOME_LEVELS, uniform(seed, "income_level")),
        "living_district": gen_choice(DISTRICTS, uniform(seed, "living_district")),
    })


def generate_purchases(spark: SparkSession, n: int, seed: int,
                       profiles: tuple[MerchantProfile, ...] = PROFILES) -> DataFrame:
    """``n`` purchases per merchant profile, ids running on across profiles."""
    parts = []
    for k, p in enumerate(profiles):
        s = seed * 1_000 + k
        parts.append(generate_table(spark, n, {
            "transaction_date": gen_timestamp(*PURCHASE_TIME, uniform(s, "transaction_date")),
            "transaction_amount": gen_int(*AMOUNT_RANGE, uniform(s, "transaction_amount")).cast("decimal(8,2)"),
            "payment_method": gen_choice(PAYMENT_METHODS, uniform(s, "payment_method")),
            "coupon_used": gen_bool(COUPON_USE_RATE, uniform(s, "coupon_used")),
            "coupon_id": gen_int(*p.coupons, uniform(s, "coupon_id")),
            "customer_id": gen_int(*CUSTOMER_RANGE, uniform(s, "customer_id")),
            "company_id": gen_constant(p.company_id).cast("long"),
            "shop_id": gen_int(*p.shops, uniform(s, "shop_id")),
        }, start=1 + k * n))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def typed_like(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast generated columns to the types of the table they stand in for."""
    return df.select(*[F.col(c).cast(schema[c].dataType).alias(c) for c in df.columns])


def generate_members_query(spark: SparkSession, sf_dir: str, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    """A million synthetic members, typed like the members table."""
    return typed_like(generate_members(spark, n, seed), stored_schema(spark, sf_dir, "members"))


def generate_purchases_query(spark: SparkSession, sf_dir: str, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    """A million synthetic purchases per merchant profile, typed like the purchases table."""
    return typed_like(generate_purchases(spark, n, seed), stored_schema(spark, sf_dir, "purchases"))
