"""Ingest jobs: portal catalog, landed payloads, the load ledger and Bronze landing.

Each job takes the Spark session and the data folder with the landed tables.  Decoded
payload lines are staged once as a Parquet table in the shared checkpoint folder when a job
uses them more than once, so the Python decoding step runs once per payload and the lineage
is cut at a stable, executor-loss-proof point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.operators import catalog, ledger
from fleetlake.plans.releases import snapshot_name
from fleetlake.session import scratch_dir, stage
from fleetlake.sources.sinks import write_table
from fleetlake.sources import payloads as pl
from fleetlake.sources.tables import FleetTables

# Reference SQL (DuckDB) for the jobs whose result SQL states directly.
_RELEASE_SNAPSHOTS_SQL = """
SELECT release_id, dataset,
       replace(dataset, '-', '_') || '_' || lpad(CAST(snapshot_year AS VARCHAR), 4, '0')
         || '_' || lpad(CAST(snapshot_month AS VARCHAR), 2, '0') AS snapshot
FROM fleet_releases
"""

CATALOG_RESOURCES_SQL = """
WITH r AS (SELECT DISTINCT reply_id, dataset, fetched_at, body FROM portal_replies),
ok AS (
  SELECT * FROM r
  WHERE json_valid(body)
    AND json_type(body, '$.success') = 'BOOLEAN'
    AND json_extract_string(body, '$.success') = 'true'
),
pos AS (
  SELECT reply_id, dataset, fetched_at, body,
         unnest(range(CAST(coalesce(json_array_length(body, '$.result.resources'), 0) AS BIGINT)))
           AS position
  FROM ok
)
SELECT reply_id, dataset, fetched_at, CAST(position AS INTEGER) AS position,
       json_extract_string(body, '$.result.resources[' || position || '].id') AS resource_id,
       json_extract_string(body, '$.result.resources[' || position || '].name') AS name,
       json_extract_string(body, '$.result.resources[' || position || '].url') AS url,
       json_extract_string(body, '$.result.resources[' || position || '].format') AS format,
       json_extract_string(body, '$.result.resources[' || position || '].created') AS created
FROM pos
"""

VALID_RESOURCES_SQL = f"""
SELECT * FROM ({CATALOG_RESOURCES_SQL}) AS resources
WHERE url IS NOT NULL AND url <> '' AND format IS NOT NULL AND format <> ''
"""

LATEST_RESOURCE_SQL = f"""
WITH v AS ({VALID_RESOURCES_SQL}),
b AS (
  SELECT *, row_number() OVER (
    PARTITION BY reply_id ORDER BY coalesce(created, '') DESC, position ASC) AS rn
  FROM v
)
SELECT reply_id, dataset, position, name, url, format, created,
       coalesce(replace(lower(name), ' ', '_'), 'frota_renavam') AS slug
FROM b WHERE rn = 1
"""

CATALOG_CHANGES_SQL = f"""
WITH res AS ({CATALOG_RESOURCES_SQL}),
with_url AS (SELECT * FROM res WHERE url IS NOT NULL AND url <> ''),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY reply_id, url ORDER BY position) AS rn FROM with_url
  ) WHERE rn = 1
),
replies AS (SELECT DISTINCT reply_id, dataset, fetched_at FROM res),
prev AS (
  SELECT reply_id,
         lag(reply_id) OVER (PARTITION BY dataset ORDER BY fetched_at, reply_id) AS prev_reply
  FROM replies
)
SELECT f.dataset, f.reply_id, f.fetched_at, f.position, f.url, f.name, f.created
FROM firsts f JOIN prev p ON p.reply_id = f.reply_id
WHERE NOT EXISTS (
  SELECT 1 FROM with_url w WHERE w.reply_id = p.prev_reply AND w.url = f.url)
"""

LEDGER_STATE_SQL = """
SELECT dataset, max(seq) AS seq, arg_max(content_hash, seq) AS content_hash,
       arg_max(snapshot, seq) AS snapshot, arg_max(committed_at, seq) AS committed_at,
       CAST(count(*) AS BIGINT) AS commits
FROM load_ledger
GROUP BY dataset
"""

PREVIOUS_SNAPSHOT_SQL = f"""
WITH r AS ({_RELEASE_SNAPSHOTS_SQL})
SELECT r.release_id, r.snapshot,
       (SELECT max(l.snapshot) FROM load_ledger l
        WHERE l.dataset = r.dataset AND l.snapshot < r.snapshot) AS previous_snapshot
FROM r
"""

SNAPSHOT_CONFLICTS_SQL = f"""
WITH r AS ({_RELEASE_SNAPSHOTS_SQL}),
     m AS (SELECT dataset, snapshot, max(seq) AS committed_seq
           FROM load_ledger GROUP BY dataset, snapshot)
SELECT r.release_id, r.snapshot, m.committed_seq IS NOT NULL AS conflict, m.committed_seq
FROM r LEFT JOIN m ON m.dataset = r.dataset AND m.snapshot = r.snapshot
"""

PAYLOAD_HASH_SQL = """
SELECT file_id, dataset, url, md5(content) AS content_hash,
       CAST(octet_length(content) AS BIGINT) AS bytes
FROM landed_files
"""

CHANGED_PAYLOADS_SQL = """
WITH h AS (SELECT file_id, dataset, md5(content) AS content_hash FROM landed_files),
     l AS (SELECT dataset, arg_max(content_hash, seq) AS latest_hash
           FROM load_ledger GROUP BY dataset)
SELECT h.file_id, h.dataset, h.content_hash, l.latest_hash,
       (l.latest_hash IS NULL OR l.latest_hash <> h.content_hash) AS changed
FROM h LEFT JOIN l ON l.dataset = h.dataset
"""

LEDGER_AUDIT_SQL = """
SELECT e.entry_id, e.dataset, e.seq, 'seq_gap' AS problem
FROM load_ledger e
WHERE e.seq <> 1 AND NOT EXISTS (
  SELECT 1 FROM load_ledger p WHERE p.dataset = e.dataset AND p.seq = e.seq - 1)
UNION ALL
SELECT e.entry_id, e.dataset, e.seq, 'orphan_hash' AS problem
FROM load_ledger e
WHERE NOT EXISTS (
    SELECT 1 FROM landed_files f WHERE f.dataset = e.dataset AND md5(f.content) = e.content_hash)
  AND NOT EXISTS (
    SELECT 1 FROM fleet_releases r WHERE r.dataset = e.dataset AND r.content_md5 = e.content_hash)
"""


def staged(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back."""
    return stage(df, purpose)


def staged_lines(spark: SparkSession, files: DataFrame) -> DataFrame:
    return staged(spark, pl.parsed_lines(files), "payload-lines")


# --- catalog --------------------------------------------------------------------------------

def catalog_resources(spark: SparkSession, root: str) -> DataFrame:
    """One row per resource listed by each successful, parseable portal reply."""
    return catalog.catalog_resources(FleetTables(spark, root).portal_replies)


def catalog_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Portal replies that are not valid JSON or not successful, with the reason."""
    return catalog.quarantined_replies(FleetTables(spark, root).portal_replies)


def valid_resources(spark: SparkSession, root: str) -> DataFrame:
    """Catalog resources with a non-empty url and format."""
    return catalog.valid_resources(catalog_resources(spark, root))


def replies_without_resource(spark: SparkSession, root: str) -> DataFrame:
    """Successful replies with no valid resource (the failures of resource selection)."""
    return catalog.replies_without_valid_resource(FleetTables(spark, root).portal_replies)


def latest_resource(spark: SparkSession, root: str) -> DataFrame:
    """Per successful reply, its newest valid resource and Bronze slug."""
    return catalog.latest_resource(catalog_resources(spark, root))


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Resources new relative to the dataset's previous successful reply."""
    return catalog.catalog_changes(catalog_resources(spark, root))


# --- payloads -------------------------------------------------------------------------------

def content_hash(spark: SparkSession, root: str) -> DataFrame:
    """MD5 fingerprint and size of every landed payload."""
    files = FleetTables(spark, root).landed_files
    return pl.content_hash(files).select("file_id", "dataset", "url", "content_hash", "bytes")


def changed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each landed payload flagged as changed against its dataset's latest committed hash."""
    t = FleetTables(spark, root)
    hashed = pl.content_hash(t.landed_files).select("file_id", "dataset", "content_hash")
    return ledger.changed_payloads(hashed, t.load_ledger).select(
        "file_id", "dataset", "content_hash", "latest_hash", "changed"
    )


def header_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Each payload header field with its raw, Bronze and canonical names."""
    return pl.header_mapping(pl.parsed_lines(FleetTables(spark, root).landed_files))


def require_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per payload, the required columns it lacks (absent or empty) and whether it is ok."""
    files = FleetTables(spark, root).landed_files
    checks = pl.payload_checks(files, staged_lines(spark, files))
    return checks.select("file_id", "missing", "ok")


def scan_landed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Raw string rows of every accepted payload under canonical column names."""
    files = FleetTables(spark, root).landed_files
    return pl.scan_landed_payloads(files, staged_lines(spark, files))


def raw_bronze_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of the landed payloads with all source columns under tidied names.

    Nothing is required of a file but that no line has more fields than the header; the files
    left out, with the reason, are in :func:`overlong_payloads`.
    """
    return pl.raw_lines(staged_lines(spark, FleetTables(spark, root).landed_files))


def overlong_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that raw Bronze rejects, with the reason."""
    return pl.overlong_payloads(staged_lines(spark, FleetTables(spark, root).landed_files))


def rejected_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads the scan rejects, with the reason."""
    files = FleetTables(spark, root).landed_files
    return pl.rejected_payloads(files, staged_lines(spark, files))


def malformed_payload_lines(spark: SparkSession, root: str) -> DataFrame:
    """Payload data lines whose field count differs from the header's."""
    return pl.malformed_lines(pl.parsed_lines(FleetTables(spark, root).landed_files))


# --- ledger ---------------------------------------------------------------------------------

def ledger_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest commit of each dataset in the load ledger and its number of commits."""
    return ledger.ledger_state(FleetTables(spark, root).load_ledger)


def release_snapshots(releases: DataFrame) -> DataFrame:
    """Releases with their snapshot name (``dataset`` with ``_``, year, two-digit month)."""
    return releases.withColumn(
        "snapshot", snapshot_name(F.col("dataset"), F.col("snapshot_year"), F.col("snapshot_month"))
    )


def previous_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each release's snapshot name and the greatest committed snapshot below it."""
    t = FleetTables(spark, root)
    rel = release_snapshots(t.fleet_releases).select("release_id", "dataset", "snapshot")
    return ledger.previous_committed(rel, t.load_ledger).select(
        "release_id", "snapshot", "previous_snapshot"
    )


def guard_new_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each release flagged when its snapshot is already committed, with the commit's seq."""
    t = FleetTables(spark, root)
    rel = release_snapshots(t.fleet_releases).select("release_id", "dataset", "snapshot")
    return ledger.snapshot_conflicts(rel, t.load_ledger).select(
        "release_id", "snapshot", "conflict", "committed_seq"
    )


def ledger_audit(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries with a sequence gap or a hash matching no landed payload or release."""
    t = FleetTables(spark, root)
    led = t.load_ledger
    known = pl.content_hash(t.landed_files).select("dataset", "content_hash").unionByName(
        t.fleet_releases.select("dataset", F.col("content_md5").alias("content_hash"))
    )
    gaps = ledger.seq_gaps(led).withColumn("problem", F.lit("seq_gap"))
    orphans = ledger.orphan_hashes(led, known).withColumn("problem", F.lit("orphan_hash"))
    cols = ["entry_id", "dataset", "seq", "problem"]
    return gaps.select(*cols).unionByName(orphans.select(*cols))


# --- Bronze landing -------------------------------------------------------------------------

def ingest_plan(t: FleetTables, committed: DataFrame) -> DataFrame:
    """Per dataset: its latest reply, chosen resource, landed file and change status.

    Changes are told by the ledger ``committed``.  ``status`` is ``catalog_failed``, ``no_resource``, ``not_landed``, ``unchanged`` or
    ``candidate`` (to be parsed; it becomes ``landed`` or ``rejected``).
    """
    replies = t.portal_replies.dropDuplicates(["reply_id"])
    w = Window.partitionBy("dataset").orderBy(F.col("fetched_at").desc(), F.col("reply_id").desc())
    latest = replies.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
    parsed = catalog.parsed_replies(latest).select("reply_id", "dataset", "reason")
    chosen = catalog.latest_resource(catalog.catalog_resources(latest)).select(
        "reply_id", F.col("name").alias("resource_name"), "url", "slug"
    )
    # The newest file of each url is chosen by its landing time, and only that one is hashed.
    wf = Window.partitionBy("url").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    chosen_files = (
        t.landed_files.select("file_id", "url", "landed_at")
        .join(chosen.select("url"), "url", "left_semi")
        .withColumn("__rn", F.row_number().over(wf))
        .where(F.col("__rn") == 1)
        .select("file_id", "url")
    )
    newest = (
        pl.content_hash(t.landed_files.join(chosen_files, ["file_id", "url"], "left_semi"))
        .select("file_id", "url", "landed_at", "content_hash")
        .dropDuplicates(["url"])  # a download that was recorded twice
    )
    plan = (
        parsed.join(chosen, "reply_id", "left")
        .join(newest, "url", "left")
        .join(ledger.latest_hashes(committed), "dataset", "left")
    )
    status = (
        F.when(F.col("reason").isNotNull(), F.lit("catalog_failed"))
        .when(F.col("url").isNull(), F.lit("no_resource"))
        .when(F.col("file_id").isNull(), F.lit("not_landed"))
        .when(F.col("latest_hash") == F.col("content_hash"), F.lit("unchanged"))
        .otherwise(F.lit("candidate"))
    )
    return plan.withColumn("status", status)


BRONZE_SCHEMA = (
    "file_id long, line_no long, fields array<struct<name: string, value: string>>, "
    "dataset string, bronze_name string"
)


def land_payloads(t: FleetTables, committed: DataFrame, target: str) -> DataFrame:
    """Land the newest changed payload of each dataset under ``target`` with all its columns.

    One table per landed dataset (``dataset=<dataset>/bronze_name=<slug>``) replaces its earlier
    copy.  Returns the plan of :func:`ingest_plan` with the final ``status`` and ``lines``.
    """
    plan = stage(ingest_plan(t, committed), "ingest-plan")
    candidates = plan.where(F.col("status") == "candidate").select(
        "file_id", "dataset", F.col("slug").alias("bronze_name")
    )
    files = t.landed_files.join(candidates.select("file_id"), "file_id", "left_semi")
    parsed = staged_lines(t.spark, files)
    checks = stage(pl.payload_checks(files, parsed).select("file_id", "reason"), "payload-checks")
    accepted = candidates.join(checks.where("reason IS NULL"), "file_id", "left_semi")
    landed = pl.raw_lines(parsed).join(accepted, "file_id")
    write_table(landed, target, partition_by=["dataset", "bronze_name"], replace_partitions=True)
    counts = parsed.where("line_no > 0").groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    status = (
        F.when(F.col("status") != "candidate", F.col("status"))
        .when(F.col("reject_reason").isNull(), F.lit("landed"))
        .otherwise(F.lit("rejected"))
    )
    return (
        plan.join(checks.withColumnRenamed("reason", "reject_reason"), "file_id", "left")
        .join(counts, "file_id", "left")
        .withColumn("status", status)
        .withColumn("lines", F.when(F.col("status") == "landed", F.col("lines")).otherwise(F.lit(0)))
    )


def bronze_ingest(
    spark: SparkSession, root: str, bronze_dir: str | None = None
) -> DataFrame:
    """Land the newest changed payload of each catalog dataset as a raw Bronze table.

    Each table holds every source column of its payload (:func:`land_payloads`); unchanged
    payloads are skipped without writing and the ledger is not touched.  Returns one status row
    per dataset.
    """
    t = FleetTables(spark, root)
    out = land_payloads(t, t.load_ledger, bronze_dir or scratch_dir(spark, "bronze"))
    return out.select(
        "dataset",
        "status",
        F.when(F.col("status") != "catalog_failed", F.col("resource_name")).alias("resource_name"),
        "url",
        "content_hash",
        F.when(F.col("status") == "landed", F.col("slug")).alias("bronze_name"),
        "lines",
    )
