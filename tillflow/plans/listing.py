"""Jobs over raw folder listings (``dir_listing``) and the load ledger.

A listing row is (listed_at, dir, entry, facts); facts is the server's MLSD
fact line, or NULL when the server gave names only. A folder's *latest listing*
is the set of its rows with the greatest ``listed_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.facts import (
    NAMES_ONLY_SIZE, NAMES_ONLY_TIME, fact, fact_sql, is_file, modify_time, modify_time_sql, size_fact)
from tillflow.operators.ids import sequential_ids
from tillflow.session import new_schema_dir
from tillflow.sources.tables import read_table

LISTING_KEY = ["listed_at", "dir", "entry"]


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dir_listing")


def unique_rows(listing: DataFrame) -> DataFrame:
    """Listing rows stored more than once count once."""
    return listing.dropDuplicates(LISTING_KEY)


def latest_listing(listing: DataFrame) -> DataFrame:
    """Rows of each folder's latest listing (its greatest listed_at)."""
    latest = listing.groupBy("dir").agg(F.max("listed_at").alias("_latest"))
    return listing.join(latest, "dir").where(F.col("listed_at") == F.col("_latest")).drop("_latest")


def parse_listing_facts_df(listing: DataFrame) -> DataFrame:
    """Every listing entry with facts, its facts typed: type, modify time (with fraction), size, perm."""
    rows = unique_rows(listing.where(F.col("facts").isNotNull()))
    facts = F.col("facts")
    return rows.select(
        "listed_at", "dir", "entry",
        F.lower(fact(facts, "type")).alias("entry_type"),
        modify_time(facts, keep_fraction=True).alias("modify_time"),
        size_fact(facts).alias("size"),
        fact(facts, "perm").alias("perm"))


def parse_listing_facts(spark: SparkSession, folder: str) -> DataFrame:
    return parse_listing_facts_df(_listing(spark, folder))


def file_manifest_df(listing: DataFrame) -> DataFrame:
    """Files of every listing with their modification time (to the second) and size."""
    rows = unique_rows(listing.where(F.col("facts").isNotNull() & is_file(F.col("facts"))))
    return rows.select("listed_at", "dir", F.col("entry").alias("file_name"),
                       modify_time(F.col("facts")).alias("last_changed"),
                       size_fact(F.col("facts")).alias("file_size"))


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return file_manifest_df(_listing(spark, folder))


def names_only_facts() -> dict[str, Column]:
    return {
        "last_changed": F.lit(NAMES_ONLY_TIME).cast("timestamp_ntz"),
        "file_size": F.lit(NAMES_ONLY_SIZE).cast("bigint"),
    }


def file_manifest_names_only_df(listing: DataFrame) -> DataFrame:
    """Every entry but '.' and '..' with placeholder time and size (servers giving names only)."""
    rows = unique_rows(listing.where(~F.col("entry").isin(".", "..")))
    cols = names_only_facts()
    return rows.select("listed_at", "dir", F.col("entry").alias("file_name"),
                       cols["last_changed"].alias("last_changed"), cols["file_size"].alias("file_size"))


def file_manifest_names_only(spark: SparkSession, folder: str) -> DataFrame:
    return file_manifest_names_only_df(_listing(spark, folder))


def listing_snapshot_diff_df(listing: DataFrame) -> DataFrame:
    """Files added, removed or changed between consecutive listings of each folder.

    Only listings with facts count; the first listing of a folder is compared
    with an empty one. Size and modify facts are compared as text.
    """
    with_facts = listing.where(F.col("facts").isNotNull())
    listings = with_facts.select("dir", "listed_at").distinct()
    nxt = listings.withColumn("_next", F.lead("listed_at").over(Window.partitionBy("dir").orderBy("listed_at")))
    facts = F.col("facts")
    files = unique_rows(with_facts.where(is_file(facts))).select(
        "dir", "listed_at", F.col("entry").alias("file_name"),
        fact(facts, "size").alias("_size"), fact(facts, "modify").alias("_modify"), F.lit(True).alias("_cur"))
    prev = (files.join(nxt, ["dir", "listed_at"]).where(F.col("_next").isNotNull())
            .select("dir", F.col("_next").alias("listed_at"), "file_name", F.col("_size").alias("_psize"),
                    F.col("_modify").alias("_pmodify"), F.lit(True).alias("_prev")))
    both = files.join(prev, ["dir", "listed_at", "file_name"], "full_outer")
    differs = ~F.col("_size").eqNullSafe(F.col("_psize")) | ~F.col("_modify").eqNullSafe(F.col("_pmodify"))
    change = (F.when(F.col("_cur").isNotNull() & F.col("_prev").isNull(), F.lit("added"))
              .when(F.col("_prev").isNotNull() & F.col("_cur").isNull(), F.lit("removed"))
              .when(differs, F.lit("changed")))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "dir", "listed_at", "file_name", "change")


def listing_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    return listing_snapshot_diff_df(_listing(spark, folder))


# Typed facts in plain SQL (DuckDB dialect, the listing table as a view).
PARSE_LISTING_FACTS_SQL = f"""
SELECT listed_at, dir, entry, lower({fact_sql("type")}) AS entry_type,
       {modify_time_sql(keep_fraction=True)} AS modify_time,
       TRY_CAST({fact_sql("size")} AS BIGINT) AS size, {fact_sql("perm")} AS perm
FROM (SELECT DISTINCT * FROM dir_listing WHERE facts IS NOT NULL)
"""

# The manifests in plain SQL (DuckDB dialect, the listing table as a view).
FILE_MANIFEST_SQL = f"""
SELECT listed_at, dir, entry AS file_name, {modify_time_sql()} AS last_changed,
       TRY_CAST({fact_sql("size")} AS BIGINT) AS file_size
FROM (SELECT DISTINCT * FROM dir_listing WHERE facts IS NOT NULL)
WHERE lower({fact_sql("type")}) = 'file'
"""

FILE_MANIFEST_NAMES_ONLY_SQL = f"""
SELECT DISTINCT listed_at, dir, entry AS file_name, TIMESTAMP '{NAMES_ONLY_TIME}' AS last_changed,
       CAST({NAMES_ONLY_SIZE} AS BIGINT) AS file_size
FROM dir_listing WHERE entry NOT IN ('.', '..')
"""

# The same change feed in plain SQL (DuckDB dialect, the listing table as a view).
LISTING_SNAPSHOT_DIFF_SQL = f"""
WITH l AS (SELECT DISTINCT dir, listed_at FROM dir_listing WHERE facts IS NOT NULL),
n AS (SELECT dir, listed_at, LEAD(listed_at) OVER (PARTITION BY dir ORDER BY listed_at) AS next_at FROM l),
f AS (SELECT dir, listed_at, entry AS file_name, {fact_sql("size")} AS size, {fact_sql("modify")} AS modify
      FROM (SELECT DISTINCT * FROM dir_listing WHERE facts IS NOT NULL)
      WHERE lower({fact_sql("type")}) = 'file'),
p AS (SELECT f.dir, n.next_at AS listed_at, f.file_name, f.size, f.modify
      FROM f JOIN n ON f.dir = n.dir AND f.listed_at = n.listed_at WHERE n.next_at IS NOT NULL)
SELECT COALESCE(c.dir, p.dir) AS dir, COALESCE(c.listed_at, p.listed_at) AS listed_at,
       COALESCE(c.file_name, p.file_name) AS file_name,
       CASE WHEN p.dir IS NULL THEN 'added' WHEN c.dir IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM f c FULL OUTER JOIN p ON c.dir = p.dir AND c.listed_at = p.listed_at AND c.file_name = p.file_name
WHERE p.dir IS NULL OR c.dir IS NULL OR c.size IS DISTINCT FROM p.size OR c.modify IS DISTINCT FROM p.modify
"""


def latest_files(listing: DataFrame) -> DataFrame:
    """(dir, file_name, last_changed, file_size) of the files in each folder's latest listing."""
    rows = unique_rows(latest_listing(listing).where(is_file(F.col("facts"))))
    return rows.select("dir", F.col("entry").alias("file_name"),
                       modify_time(F.col("facts")).alias("last_changed"),
                       size_fact(F.col("facts")).alias("file_size"))


def file_fetch_df(listing: DataFrame, files: DataFrame) -> DataFrame:
    """Bytes of every file in the latest listings, with listed and fetched size (NULL if missing)."""
    wanted = latest_files(listing).select("dir", "file_name", F.col("file_size").alias("listed_size"))
    got = files.select("path", "content")
    joined = wanted.join(got, F.concat(wanted["dir"], wanted["file_name"]) == got["path"], "left")
    return joined.select("dir", "file_name", "listed_size",
                         F.octet_length("content").cast("bigint").alias("fetched_size"), "content")


def file_fetch(spark: SparkSession, folder: str) -> DataFrame:
    return file_fetch_df(_listing(spark, folder), read_table(spark, folder, "poslog_files"))


# The same fetch check in plain SQL (DuckDB dialect, tables as views under their names).
FILE_FETCH_SQL = f"""
WITH lt AS (SELECT dir, MAX(listed_at) AS m FROM dir_listing GROUP BY dir),
l AS (SELECT DISTINCT d.* FROM dir_listing d JOIN lt ON d.dir = lt.dir AND d.listed_at = lt.m
      WHERE lower({fact_sql("type")}) = 'file')
SELECT l.dir, l.entry AS file_name, TRY_CAST({fact_sql("size")} AS BIGINT) AS listed_size,
       CAST(octet_length(p.content) AS BIGINT) AS fetched_size, p.content
FROM l LEFT JOIN poslog_files p ON p.path = l.dir || l.entry
"""


def next_ids(rows: DataFrame, ledger: DataFrame, key: str, id_col: str = "id") -> DataFrame:
    """Add dense ids above every ledger id, one per row of ``rows`` (``key`` unique)."""
    start = ledger.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    return sequential_ids(rows, key=key, order=[key], start=int(start), id_col=id_col)


def manifest_enqueue_df(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """New manifest rows for the files of the latest listings: fresh ids, no load time."""
    files = latest_files(listing).withColumn("_key", F.concat("dir", "file_name"))
    with_ids = next_ids(files, ledger, "_key")
    return with_ids.select("id", "dir", "file_name", "file_size", "last_changed",
                           F.lit(None).cast("timestamp_ntz").alias("loaded"))


def manifest_enqueue(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    out = f"{target_dir or new_schema_dir(spark, 'manifest_enqueue')}/xml_source"
    manifest_enqueue_df(_listing(spark, folder), read_table(spark, folder, "load_ledger")) \
        .write.mode("append").parquet(out)
    return spark.read.parquet(out)


def mark_loaded(manifest: DataFrame, load_time: dt.datetime | Column | None = None) -> DataFrame:
    """Every manifest row stamped ``loaded = load_time`` (default: now, local time)."""
    stamp = (F.localtimestamp() if load_time is None
             else load_time if isinstance(load_time, Column) else F.lit(load_time).cast("timestamp_ntz"))
    return manifest.withColumn("loaded", stamp)


def manifest_mark_loaded(spark: SparkSession, folder: str, load_time: dt.datetime | None = None,
                         target_dir: str | None = None) -> DataFrame:
    out = f"{target_dir or new_schema_dir(spark, 'manifest_mark_loaded')}/xml_source"
    ledger = read_table(spark, folder, "load_ledger")
    mark_loaded(ledger, load_time).select("id", "file_name", "file_size", "last_changed", "loaded") \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ledger_merge_df(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """One current ledger entry per receipt file, from the latest listings and the ledger."""
    latest = unique_rows(latest_listing(listing))
    facts = F.col("facts")
    files = latest.where((facts.isNull() | is_file(facts)) & F.col("entry").endswith(".xml"))
    names_only = names_only_facts()
    listed = files.select(
        F.col("entry").alias("file_name"),
        F.when(facts.isNull(), names_only["file_size"]).otherwise(size_fact(facts)).alias("file_size"),
        F.when(facts.isNull(), names_only["last_changed"]).otherwise(modify_time(facts)).alias("last_changed"),
    )
    # A name listed in several folders keeps one entry: the greatest (size, time) pair.
    listed = listed.groupBy("file_name").agg(F.max(F.struct("file_size", "last_changed")).alias("_f")) \
        .select("file_name", "_f.file_size", "_f.last_changed")
    loaded = ledger.groupBy("file_name", "file_size", "last_changed").agg(F.max("loaded").alias("loaded"))
    from_listing = listed.join(loaded, ["file_name", "file_size", "last_changed"], "left")
    latest_ledger = ledger.groupBy("file_name").agg(
        F.max_by(F.struct("file_size", "last_changed", "loaded"), "id").alias("_l"))
    only_ledger = latest_ledger.join(listed.select("file_name"), "file_name", "left_anti").select(
        "file_name", "_l.file_size", "_l.last_changed", "_l.loaded")
    return from_listing.unionByName(only_ledger)


def ledger_merge(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    out = f"{target_dir or new_schema_dir(spark, 'ledger_merge')}/load_ledger"
    ledger_merge_df(_listing(spark, folder), read_table(spark, folder, "load_ledger")) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# The same merge in plain SQL (DuckDB dialect, tables as views under their names).
LEDGER_MERGE_SQL = f"""
WITH lt AS (SELECT dir, MAX(listed_at) AS m FROM dir_listing GROUP BY dir),
l AS (SELECT DISTINCT d.* FROM dir_listing d JOIN lt ON d.dir = lt.dir AND d.listed_at = lt.m),
fl AS (SELECT entry AS file_name,
              CASE WHEN facts IS NULL THEN {NAMES_ONLY_SIZE}
                   ELSE TRY_CAST({fact_sql("size")} AS BIGINT) END AS file_size,
              CASE WHEN facts IS NULL THEN TIMESTAMP '{NAMES_ONLY_TIME}'
                   ELSE {modify_time_sql()} END AS last_changed
       FROM l WHERE (facts IS NULL OR lower({fact_sql("type")}) = 'file') AND suffix(entry, '.xml')),
listed AS (SELECT file_name, file_size, last_changed FROM fl
           QUALIFY ROW_NUMBER() OVER (PARTITION BY file_name
                                      ORDER BY file_size DESC NULLS LAST, last_changed DESC NULLS LAST) = 1),
ld AS (SELECT file_name, file_size, last_changed, MAX(loaded) AS loaded FROM load_ledger
       GROUP BY file_name, file_size, last_changed),
last AS (SELECT file_name, file_size, last_changed, loaded FROM load_ledger
         QUALIFY ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY id DESC) = 1)
SELECT x.file_name, x.file_size, x.last_changed, ld.loaded
FROM listed x LEFT JOIN ld ON x.file_name = ld.file_name AND x.file_size = ld.file_size
                           AND x.last_changed = ld.last_changed
UNION ALL
SELECT file_name, file_size, last_changed, loaded FROM last
WHERE file_name NOT IN (SELECT file_name FROM listed)
"""


def list_files_view(spark: SparkSession, listing: DataFrame, function_name: str = "latest_listed_files",
                    view_name: str = "tillflow_dir_listing") -> str:
    """Register a SQL table function ``function_name(dir)`` over ``listing``; returns its name.

    Example: ``SELECT * FROM latest_listed_files('/exports/311/31101/')``.
    """
    latest_files(listing).createOrReplaceTempView(view_name)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(folder STRING)
        RETURNS TABLE (dir STRING, file_name STRING, last_changed TIMESTAMP_NTZ, file_size BIGINT)
        RETURN SELECT dir, file_name, last_changed, file_size FROM {view_name} WHERE dir = folder
    """)
    return function_name


# The files the table function returns for every folder, in plain SQL (DuckDB dialect).
LIST_FILES_SQL = f"""
WITH lt AS (SELECT dir, MAX(listed_at) AS m FROM dir_listing GROUP BY dir),
l AS (SELECT DISTINCT d.* FROM dir_listing d JOIN lt ON d.dir = lt.dir AND d.listed_at = lt.m)
SELECT dir, entry AS file_name, {modify_time_sql()} AS last_changed, TRY_CAST({fact_sql("size")} AS BIGINT) AS file_size
FROM l WHERE lower({fact_sql("type")}) = 'file'
"""


def list_files_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL table function applied to every folder of the listing, results united."""
    listing = _listing(spark, folder)
    fn = list_files_view(spark, listing)
    listing.select("dir").distinct().createOrReplaceTempView("tillflow_listed_dirs")
    return spark.sql(f"SELECT f.* FROM tillflow_listed_dirs d, LATERAL {fn}(d.dir) f")
