"""Customer directory: current entries, the customers relation and directory checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesight.functions import decimal_text, decimal_text_is_valid, flatten_columns
from salesight.operators.oracle_ctes import CURRENT_USERS_CTE

# Identity fields of a customer as published.
IDENTITY_COLUMNS = ["name", "username", "email"]
CUSTOMER_COLUMNS = ["customer_id", "name", "username", "email", "lat", "lon"]


def current_users(user_records: DataFrame) -> DataFrame:
    """The latest entry per directory id, with every column of the entry.

    Entries tied on ``fetched_at`` are identical, so ``max_by`` picks any of
    them. This is one aggregate with a partial (map-side) phase: a customer
    fetched many times is combined before the shuffle.
    """
    others = [c for c in user_records.columns if c not in ("id", "fetched_at")]
    latest = user_records.groupBy("id").agg(
        F.max_by(F.struct(*others), "fetched_at").alias("entry"),
        F.max("fetched_at").alias("fetched_at"),
    )
    return latest.select("id", *[F.col("entry").getField(c).alias(c) for c in others], "fetched_at")


def with_coordinates(users: DataFrame) -> DataFrame:
    """Adds lat and lon read from the address text; NULL when missing or not a number."""
    return users.withColumns(
        {
            "lat": decimal_text(F.col("address.geo.lat")),
            "lon": decimal_text(F.col("address.geo.lng")),
        }
    )


def customers(user_records: DataFrame) -> DataFrame:
    """The customers relation: one row per id with identity fields and numeric coordinates."""
    users = with_coordinates(current_users(user_records))
    return users.select(F.col("id").alias("customer_id"), *IDENTITY_COLUMNS, "lat", "lon")


def bad_coordinates(user_records: DataFrame) -> DataFrame:
    """Current entries whose coordinate text is present but is not a decimal number."""
    users = current_users(user_records)
    lat, lng = F.col("address.geo.lat"), F.col("address.geo.lng")
    bad = (lat.isNotNull() & ~decimal_text_is_valid(lat)) | (lng.isNotNull() & ~decimal_text_is_valid(lng))
    return users.where(bad).select(
        F.col("id").alias("customer_id"), lat.alias("lat_text"), lng.alias("lng_text")
    )


def flatten_user_records(user_records: DataFrame) -> DataFrame:
    """Every leaf of a directory entry as a column named by its path joined with '_'."""
    return user_records.select(*flatten_columns(user_records.schema))


# Fields whose change makes a new version of a directory entry.
HISTORY_STATE = ["name", "username", "email", "address", "company"]


def history_versions(entries: DataFrame) -> DataFrame:
    """The versions among directory entries: exact copies and unchanged states dropped.

    A row is a version when its tracked fields differ from the previous kept
    row of the same id (by ``fetched_at``). The window is per id; one id holds
    only its own fetches, so groups stay small.
    """
    rows = entries.select("id", *HISTORY_STATE, "fetched_at").dropDuplicates()
    by_time = Window.partitionBy("id").orderBy("fetched_at")
    state = F.struct(*HISTORY_STATE)
    prev = F.lag(state).over(by_time)
    return rows.withColumn("prev_state", prev).where(
        F.col("prev_state").isNull() | ~F.col("prev_state").eqNullSafe(state)
    ).drop("prev_state")


def merge_history(stored: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Stored versions updated with newer fetches; only ids with new entries are recomputed.

    ``stored`` holds versions in the shape of :func:`history_versions`. New
    entries are expected to be fetched after the stored versions of their id.
    """
    touched = new_entries.select("id").distinct()
    kept = stored.join(touched, "id", "left_anti")
    redone = history_versions(
        stored.join(touched, "id", "left_semi").unionByName(new_entries.select("id", *HISTORY_STATE, "fetched_at"))
    )
    return kept.unionByName(redone)


def history_view(versions: DataFrame) -> DataFrame:
    """Versions with validity intervals and numeric coordinates."""
    by_time = Window.partitionBy("id").orderBy("fetched_at")
    history = with_coordinates(versions.withColumn("valid_to", F.lead("fetched_at").over(by_time)))
    return history.select(
        F.col("id").alias("customer_id"),
        "name",
        "email",
        "lat",
        "lon",
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def customer_history(user_records: DataFrame) -> DataFrame:
    """Slowly changing history of each directory entry with validity intervals."""
    return history_view(history_versions(user_records))


def user_record_quality(user_records: DataFrame) -> DataFrame:
    """One row per (entry, problem) for unusable addresses, coordinates, e-mails or untrimmed text."""
    addr, geo = F.col("address"), F.col("address.geo")
    lat, lng = F.col("address.geo.lat"), F.col("address.geo.lng")
    email_stripped = F.regexp_replace(F.col("email"), r"^\s+|\s+$", "")

    def untrimmed(c: str):
        return F.coalesce(F.col(c).rlike(r"^\s|\s$"), F.lit(False))

    checks = [
        ("no_address", addr.isNull()),
        ("no_geo", addr.isNotNull() & geo.isNull()),
        ("bad_coordinate", geo.isNotNull() & (~decimal_text_is_valid(lat) | ~decimal_text_is_valid(lng))),
        ("empty_email", F.col("email").isNull() | (email_stripped == "")),
        ("untrimmed_text", untrimmed("name") | untrimmed("email")),
    ]
    problems = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    )
    return (
        user_records.select("id", "fetched_at", F.explode(problems).alias("problem"))
        .dropDuplicates(["id", "fetched_at", "problem"])
    )


def shared_names(user_records: DataFrame) -> DataFrame:
    """Names held by two or more current customers, which the by-name summary merges."""
    users = current_users(user_records).where(F.col("name").isNotNull())
    return (
        users.groupBy("name")
        .agg(F.count("*").alias("n_customers"), F.sort_array(F.collect_list("id")).alias("customer_ids"))
        .where(F.col("n_customers") >= 2)
    )


def email_domain_counts(user_records: DataFrame) -> DataFrame:
    """Current customers per e-mail domain; the domain is lower-cased, so case does not matter."""
    users = current_users(user_records)
    email = F.regexp_replace(F.col("email"), r"^\s+|\s+$", "")
    domain = F.lower(F.regexp_extract(email, r"@([^@]*)$", 1))
    return (
        users.select(F.when(email.contains("@"), domain).alias("domain"))
        .where(F.col("domain").isNotNull() & (F.col("domain") != ""))
        .groupBy("domain")
        .agg(F.count("*").alias("n_customers"))
    )


# Reference SQL (DuckDB) for the directory operators above.

_NUMBER = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"

CUSTOMERS_SQL = f"""
WITH {CURRENT_USERS_CTE}
SELECT id AS customer_id, name, username, email, lat, lon FROM cur
"""

FLATTEN_USER_RECORDS_SQL = """
SELECT id, name, username, email, address.street AS address_street, address.suite AS address_suite,
       address.city AS address_city, address.zipcode AS address_zipcode, address.geo.lat AS address_geo_lat,
       address.geo.lng AS address_geo_lng, phone, website, company.name AS company_name,
       company.catchPhrase AS "company_catchPhrase", company.bs AS company_bs, fetched_at
FROM user_records
"""

CUSTOMER_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM user_records),
l AS (SELECT *, lag(struct_pack(name, username, email, address, company))
                  OVER (PARTITION BY id ORDER BY fetched_at) AS prev
      FROM d),
v AS (SELECT * FROM l
      WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(name, username, email, address, company))
SELECT id AS customer_id, name, email,
       CASE WHEN regexp_matches(trim(address.geo.lat), {_NUMBER}) THEN CAST(trim(address.geo.lat) AS DOUBLE) END AS lat,
       CASE WHEN regexp_matches(trim(address.geo.lng), {_NUMBER}) THEN CAST(trim(address.geo.lng) AS DOUBLE) END AS lon,
       fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS valid_to,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) IS NULL AS is_current
FROM v
"""

USER_RECORD_QUALITY_SQL = f"""
SELECT DISTINCT id, fetched_at, problem FROM (
  SELECT id, fetched_at, 'no_address' AS problem FROM user_records WHERE address IS NULL
  UNION ALL SELECT id, fetched_at, 'no_geo' FROM user_records WHERE address IS NOT NULL AND address.geo IS NULL
  UNION ALL SELECT id, fetched_at, 'bad_coordinate' FROM user_records
    WHERE address.geo IS NOT NULL AND (NOT COALESCE(regexp_matches(trim(address.geo.lat), {_NUMBER}), false)
                                       OR NOT COALESCE(regexp_matches(trim(address.geo.lng), {_NUMBER}), false))
  UNION ALL SELECT id, fetched_at, 'empty_email' FROM user_records WHERE email IS NULL OR trim(email) = ''
  UNION ALL SELECT id, fetched_at, 'untrimmed_text' FROM user_records
    WHERE COALESCE(regexp_matches(name, '^\\s|\\s$'), false) OR COALESCE(regexp_matches(email, '^\\s|\\s$'), false)
)
"""

SHARED_NAMES_SQL = f"""
WITH {CURRENT_USERS_CTE}
SELECT name, COUNT(*) AS n_customers, list_sort(list(id)) AS customer_ids
FROM cur WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) >= 2
"""

EMAIL_DOMAIN_COUNTS_SQL = f"""
WITH {CURRENT_USERS_CTE},
e AS (SELECT trim(email) AS t FROM cur)
SELECT lower(regexp_extract(t, '@([^@]*)$', 1)) AS domain, COUNT(*) AS n_customers
FROM e WHERE t LIKE '%@%' AND regexp_extract(t, '@([^@]*)$', 1) <> '' GROUP BY 1
"""
