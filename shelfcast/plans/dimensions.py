"""Customer history and the customer dimension.

History is type-2 over the stacked full extracts of the customer source.
The dimension widens versions with address, demographics, household and
income band.  Demographics, households and income bands are fixed-size
lookups and broadcast after a size check; addresses grow with customers and
take a shuffle join once they outgrow the broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import calendar, scd2
from shelfcast.operators.channels import channel_frames, sales_lines
from shelfcast.operators.joins import join_dim, small
from shelfcast.sources.store import written
from shelfcast.sources.tables import Tables

KEY = "c_customer_sk"

# The customer source's columns in order; all but the key are tracked.
CUSTOMER_COLUMNS = [
    "c_customer_sk", "c_customer_id", "c_current_cdemo_sk", "c_current_hdemo_sk",
    "c_current_addr_sk", "c_first_shipto_date_sk", "c_first_sales_date_sk", "c_salutation",
    "c_first_name", "c_last_name", "c_preferred_cust_flag", "c_birth_day", "c_birth_month",
    "c_birth_year", "c_birth_country", "c_login", "c_email_address", "c_last_review_date_sk",
]
TRACKED = CUSTOMER_COLUMNS[1:]
# Columns in which the legacy history can't compare a NULL; in the others it counts as 0.
LEGACY_STRICT = ["c_customer_id", "c_salutation", "c_first_name", "c_last_name", "c_preferred_cust_flag",
                 "c_birth_country", "c_login", "c_email_address", "c_current_addr_sk"]
HISTORY_COLUMNS = CUSTOMER_COLUMNS + ["start_date", "end_date"]

# Lookup columns copied into the dimension, as (source, dimension name).
ADDRESS_COLUMNS = [
    ("ca_address_id", "address_id"), ("ca_street_number", "street_number"),
    ("ca_street_name", "street_name"), ("ca_suite_number", "suite_number"),
    ("ca_city", "city"), ("ca_county", "county"), ("ca_state", "state"), ("ca_zip", "zip"),
    ("ca_country", "country"), ("ca_gmt_offset", "gmt_offset"),
    ("ca_location_type", "location_type"),
]
DEMOGRAPHIC_COLUMNS = [
    ("cd_gender", "gender"), ("cd_marital_status", "marital_status"),
    ("cd_education_status", "education_status"), ("cd_purchase_estimate", "purchase_estimate"),
    ("cd_credit_rating", "credit_rating"), ("cd_dep_count", "cd_dep_count"),
    ("cd_dep_employed_count", "dep_employed_count"),
    ("cd_dep_college_count", "dep_college_count"),
]
HOUSEHOLD_COLUMNS = [
    ("hd_buy_potential", "buy_potential"), ("hd_dep_count", "hd_dep_count"),
    ("hd_vehicle_count", "vehicle_count"), ("hd_income_band_sk", "income_band_sk"),
]
INCOME_COLUMNS = [
    ("ib_lower_bound", "income_band_lower_bound"), ("ib_upper_bound", "income_band_upper_bound"),
]

# Names of the all-versions variant where they differ from the current one.
HISTORY_RENAMES = {
    "customer_sk": "customer", "current_cdemo_sk": "current_cdemo",
    "current_hdemo_sk": "current_hdemo", "current_addr_sk": "current_addr",
    "first_shipto_date_sk": "first_shipto_date", "first_sales_date_sk": "first_sales_date",
    "last_review_date_sk": "last_review_date",
    "cd_dep_count": "customer_demographics_dep_count",
    "hd_dep_count": "household_demographics_dep_count",
    "income_band_lower_bound": "lower_bound", "income_band_upper_bound": "upper_bound",
}


def customer_history(feed: DataFrame) -> DataFrame:
    """All customer versions from every extract of the feed."""
    return scd2.build_history(feed, KEY, TRACKED).select(*HISTORY_COLUMNS)


def customer_history_compat(feed: DataFrame) -> DataFrame:
    """All customer versions by the legacy matching and closing rules."""
    defaulted = [c for c in TRACKED if c not in LEGACY_STRICT]
    return scd2.build_history_compat(feed, KEY, LEGACY_STRICT, defaulted).select(*HISTORY_COLUMNS)


def widen(versions: DataFrame, address: DataFrame, demographics: DataFrame,
          household: DataFrame, income_band: DataFrame) -> DataFrame:
    """Versions left-joined to their lookups; a NULL or missing key gives
    NULL lookup columns and the version stays."""
    addr = address.select(F.col("ca_address_sk").alias("_addr"),
                          *[F.col(a).alias(b) for a, b in ADDRESS_COLUMNS])
    demo = demographics.select(F.col("cd_demo_sk").alias("_cdemo"),
                               *[F.col(a).alias(b) for a, b in DEMOGRAPHIC_COLUMNS])
    income = income_band.select(F.col("ib_income_band_sk").alias("_ib"),
                                *[F.col(a).alias(b) for a, b in INCOME_COLUMNS])
    house = household.select(F.col("hd_demo_sk").alias("_hdemo"),
                             *[F.col(a).alias(b) for a, b in HOUSEHOLD_COLUMNS])
    house = house.join(small(income), F.col("income_band_sk") == F.col("_ib"), "left").drop("_ib")
    base = versions.select(*[F.col(c).alias(c[2:]) for c in CUSTOMER_COLUMNS],
                           "start_date", "end_date")
    out = join_dim(base, addr, F.col("current_addr_sk") == F.col("_addr"))
    out = join_dim(out, demo, F.col("current_cdemo_sk") == F.col("_cdemo"))
    out = join_dim(out, house, F.col("current_hdemo_sk") == F.col("_hdemo"))
    lookups = [b for _, b in ADDRESS_COLUMNS + DEMOGRAPHIC_COLUMNS + HOUSEHOLD_COLUMNS + INCOME_COLUMNS]
    return out.select(*[c[2:] for c in CUSTOMER_COLUMNS], *lookups, "start_date", "end_date")


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("end_date").isNull())


def versions_asof(history: DataFrame, as_of) -> DataFrame:
    """The version of each customer valid at the date ``as_of``."""
    at = F.lit(as_of).cast("date").cast("timestamp_ntz")
    return history.where((F.col("start_date") <= at)
                         & (F.col("end_date").isNull() | (F.col("end_date") > at)))


def customer_dim_current(history: DataFrame, t: Tables) -> DataFrame:
    return widen(current_versions(history), t.customer_address, t.customer_demographics,
                 t.household_demographics, t.income_band)


def customer_dim_history(history: DataFrame, t: Tables) -> DataFrame:
    """Every version widened with today's lookups, under the variant names."""
    wide = widen(history, t.customer_address, t.customer_demographics,
                 t.household_demographics, t.income_band)
    return wide.select(*[F.col(c).alias(HISTORY_RENAMES.get(c, c)) for c in wide.columns])


def lookup_misses(history: DataFrame, address: DataFrame, demographics: DataFrame,
                  household: DataFrame) -> DataFrame:
    """Open versions whose non-NULL lookup key finds no lookup row."""
    cur = current_versions(history)
    probes = [("address", "c_current_addr_sk", address, "ca_address_sk"),
              ("demographics", "c_current_cdemo_sk", demographics, "cd_demo_sk"),
              ("household", "c_current_hdemo_sk", household, "hd_demo_sk")]
    out = None
    for name, fk, dim, pk in probes:
        keys = dim.select(F.col(pk).alias("_pk"))
        miss = (cur.where(F.col(fk).isNotNull())
                .join(small(keys), F.col(fk) == F.col("_pk"), "left_anti")
                .select(F.col(KEY).alias("customer_sk"), F.lit(name).alias("lookup"),
                        F.col(fk).alias("missing_key")))
        out = miss if out is None else out.unionByName(miss)
    return out


def sales_customer_asof(lines: DataFrame, history: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Each sales line with the billing customer's version valid on the sale
    date; lines without such a version keep NULL version columns.

    The join is an equi-join on the customer key with the validity range as
    an extra condition.  Pass a stored history: adaptive execution then splits
    the partition of a customer with very many lines.
    """
    days = date_dim.select(F.col("d_date_sk").alias("_day"), "cal_dt")
    l = (lines.where(F.col("bill_customer_sk").isNotNull())
         .join(small(days), F.col("sold_date_sk") == F.col("_day"), "inner")
         .withColumn("_at", F.col("cal_dt").cast("timestamp_ntz")))
    v = history.select(F.col(KEY).alias("_ck"), F.col("start_date").alias("version_start_date"),
                       F.col("end_date").alias("_end"), F.col("c_birth_country").alias("birth_country"),
                       F.col("c_email_address").alias("email_address"),
                       F.col("c_current_addr_sk").alias("current_addr_sk"))
    cond = ((F.col("bill_customer_sk") == F.col("_ck")) & (F.col("version_start_date") <= F.col("_at"))
            & (F.col("_end").isNull() | (F.col("_end") > F.col("_at"))))
    return l.join(v, cond, "left").select(
        "channel", "order_number", "item_sk", "sold_date_sk", "bill_customer_sk", "quantity",
        "version_start_date", "birth_country", "email_address", "current_addr_sk")


def extract_conflicts(feed: DataFrame) -> DataFrame:
    """Keys with at least two differing rows in one extract."""
    row = F.struct(*[F.col(c) for c in TRACKED])
    return (feed.groupBy("extract_date", KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(row).alias("versions"))
            .where(F.col("versions") > 1))


def stored_history(feed: DataFrame) -> DataFrame:
    """The history as a written table, with the conflicting keys beside it."""
    return written(customer_history(feed), "customer_history", customer_extract_conflicts=extract_conflicts(feed))


def build_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history; keys with conflicting rows in an extract are set aside in a table beside it."""
    return stored_history(Tables(spark, folder).customer_feed)


def build_customer_history_compat(spark: SparkSession, folder: str) -> DataFrame:
    return customer_history_compat(Tables(spark, folder).customer_feed)


def build_customer_dim_current(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return written(customer_dim_current(customer_history(t.customer_feed), t), "customer_dim")


def build_customer_dim_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return written(customer_dim_history(customer_history(t.customer_feed), t), "customer_dim")


def latest_extract_date(feed: DataFrame):
    return feed.agg(F.max("extract_date")).first()[0]


def build_customer_dim_asof(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The dimension as it stood at ``as_of``; by default the middle extract
    date, so that some customers are not yet known and some versions are
    since closed."""
    t = Tables(spark, folder)
    if as_of is None:
        dates = [r[0] for r in t.customer_feed.select("extract_date").distinct()
                 .orderBy("extract_date").collect()]
        as_of = dates[len(dates) // 2] if dates else None
    hist = customer_history(t.customer_feed)
    return widen(versions_asof(hist, as_of), t.customer_address, t.customer_demographics,
                 t.household_demographics, t.income_band)


def build_customer_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    feed = Tables(spark, folder).customer_feed
    return scd2.change_summary(feed, customer_history(feed), KEY, TRACKED)


def build_customer_extract_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return extract_conflicts(Tables(spark, folder).customer_feed)


def build_customer_lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return lookup_misses(customer_history(t.customer_feed), t.customer_address,
                         t.customer_demographics, t.household_demographics)


def build_customer_history_validation(spark: SparkSession, folder: str) -> DataFrame:
    hist = customer_history(Tables(spark, folder).customer_feed)
    return scd2.validate_history(hist, KEY, TRACKED)


def build_sales_customer_asof(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lines = sales_lines(channel_frames(t), ["order_number", "item_sk", "sold_date_sk",
                                            "bill_customer_sk", "quantity"])
    return sales_customer_asof(lines, stored_history(t.customer_feed), t.date_dim)
