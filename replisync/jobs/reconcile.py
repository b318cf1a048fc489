"""Reconciliation jobs: the replica ``replica_complaints`` against its source
``complaints`` (key ``id``), and the database copy ``claims_db``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replisync.jobs.columns import COMPLAINT_COLUMNS, VALUE_COLUMNS, any_differs, listed
from replisync.operators import diff, merge, profile, repair
from replisync.operators.align import align_to_schema
from replisync.plans import validation
from replisync.session import read_table, work_dir
from replisync.sinks.replica_store import write_version
from replisync.sinks.writes import full_load
from replisync.sources.table import table_scan

KEY = ["id"]


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "complaints"), read_table(spark, data_dir, "replica_complaints")


def diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows the replica lacks (multiset difference over all columns)."""
    s, r = _pair(spark, data_dir)
    return diff.diff_rows(s, r)


DIFF_ROWS_SQL = "SELECT * FROM complaints EXCEPT ALL SELECT * FROM replica_complaints"


def extra_replica_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica rows the source lacks; after upserts these are the kept rows."""
    s, r = _pair(spark, data_dir)
    return diff.diff_rows(r, s)


EXTRA_REPLICA_ROWS_SQL = "SELECT * FROM replica_complaints EXCEPT ALL SELECT * FROM complaints"


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total row counts of source and replica and whether they agree."""
    s, r = _pair(spark, data_dir)
    return diff.reconcile_counts(s, r)


RECONCILE_COUNTS_SQL = """
SELECT s AS source_rows, t AS target_rows, s = t AS count_ok
FROM (SELECT (SELECT count(*) FROM complaints) AS s, (SELECT count(*) FROM replica_complaints) AS t)
"""


def _claims_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full copy of claims_db, loaded into a new location."""
    path = work_dir(spark, "claims-copy")
    full_load(read_table(spark, data_dir, "claims_db"), path)
    return spark.read.parquet(path)


def validate_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and full-row checks for the complaints replica and a full copy of
    the database table, one report row per table."""
    s, r = _pair(spark, data_dir)
    pairs = [("complaints", s, r),
             ("dbo.claims_db", read_table(spark, data_dir, "claims_db"), _claims_copy(spark, data_dir))]
    return diff.validate_replicas(spark, pairs)


VALIDATE_REPLICAS_SQL = """
WITH pairs AS (
  SELECT 'complaints' AS name,
         (SELECT count(*) FROM complaints) AS source_rows,
         (SELECT count(*) FROM replica_complaints) AS target_rows,
         (SELECT count(*) FROM (SELECT * FROM complaints EXCEPT ALL SELECT * FROM replica_complaints)) AS missing_rows,
         (SELECT count(*) FROM (SELECT * FROM replica_complaints EXCEPT ALL SELECT * FROM complaints)) AS extra_rows
  UNION ALL
  SELECT 'dbo.claims_db', (SELECT count(*) FROM claims_db), (SELECT count(*) FROM claims_db), 0, 0
)
SELECT name, CAST(source_rows AS BIGINT) AS source_rows, CAST(target_rows AS BIGINT) AS target_rows,
       CAST(missing_rows AS BIGINT) AS missing_rows, CAST(extra_rows AS BIGINT) AS extra_rows,
       source_rows = target_rows AS count_ok, missing_rows = 0 AS scan_ok,
       source_rows = target_rows AND missing_rows = 0 AS passed
FROM pairs
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notification row for the validation report, handed to the
    notification sender (an outbox table in the work folder)."""
    report = validate_replicas(spark, data_dir).checkpoint(eager=True)
    summary = diff.run_summary(report)
    row = summary.first()
    validation.record_notification(work_dir(spark, "outbox"))(spark, row["subject"], row["body"])
    return summary


RUN_SUMMARY_SQL = f"""
WITH report AS ({VALIDATE_REPLICAS_SQL}),
agg AS (SELECT count(*) AS tables, count(*) FILTER (WHERE NOT passed) AS failed FROM report)
SELECT CAST(tables AS BIGINT) AS tables, CAST(failed AS BIGINT) AS failed, failed = 0 AS success,
       CASE WHEN failed = 0 THEN 'Data Replication Success Notification'
            ELSE 'Data Replication Error Notification' END AS subject,
       CASE WHEN failed = 0 THEN 'This is to inform you that Data replication has been successful.'
            ELSE ':(' END AS body
FROM agg
"""


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert complaints into its replica on ``id`` (guard first)."""
    s, r = _pair(spark, data_dir)
    return merge.merge_upsert(r, s, KEY, dataset="complaints")


MERGE_UPSERT_SQL = f"""
SELECT {listed(COMPLAINT_COLUMNS, 't.')} FROM replica_complaints t
WHERE t.id IS NULL OR NOT EXISTS (SELECT 1 FROM complaints s WHERE s.id = t.id)
UNION ALL
SELECT {listed(COMPLAINT_COLUMNS, 's.')} FROM complaints s JOIN replica_complaints t ON s.id = t.id
UNION ALL
SELECT {listed(COMPLAINT_COLUMNS, 's.')} FROM complaints s
WHERE s.id IS NULL OR NOT EXISTS (SELECT 1 FROM replica_complaints t WHERE t.id = s.id)
"""


def replicate_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the complaints replica to its source: upsert on ``id``, and remove rows whose id the source no longer has.

    The result is a new replica version, which is checked against the source; the
    outcome goes to the notification sender (an outbox table in the work folder).
    """
    s, r = _pair(spark, data_dir)
    location = work_dir(spark, "replicate-with-deletes")
    checks = validation.merge_then_validate(r, s, KEY, location, deletes=True).withColumn("passed", F.col("count_ok") & F.col("scan_ok"))
    row = diff.run_summary(checks).first()
    validation.record_notification(work_dir(spark, "outbox"))(spark, row["subject"], row["body"])
    return table_scan(spark, location)


REPLICATE_WITH_DELETES_SQL = """
SELECT s.* FROM complaints s LEFT JOIN (SELECT id, count(*) AS n FROM replica_complaints GROUP BY id) r ON s.id = r.id,
       range(greatest(1, coalesce(r.n, 1)))
"""


def restore_lost_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give replica rows that lost their id that of the complaint with the same content, as a new replica version."""
    s, r = _pair(spark, data_dir)
    location = work_dir(spark, "restore-keys")
    write_version(repair.restore_lost_keys(r, s, KEY), location)
    return table_scan(spark, location)


RESTORE_LOST_KEYS_SQL = f"""
WITH lost AS (SELECT {listed(VALUE_COLUMNS)}, count(*) AS copies FROM replica_complaints WHERE id IS NULL GROUP BY {listed(VALUE_COLUMNS)}),
found AS (SELECT {listed(VALUE_COLUMNS)}, count(*) AS n, min(id) AS id FROM complaints GROUP BY {listed(VALUE_COLUMNS)}),
g AS (SELECT f.id, {listed(VALUE_COLUMNS, 'l.')}, l.copies, f.n FROM lost l LEFT JOIN found f
      ON {" AND ".join(f"l.{c} IS NOT DISTINCT FROM f.{c}" for c in VALUE_COLUMNS)})
SELECT * FROM replica_complaints WHERE id IS NOT NULL
UNION ALL
SELECT id, {listed(VALUE_COLUMNS)} FROM g WHERE n = 1 AND id NOT IN (SELECT id FROM replica_complaints WHERE id IS NOT NULL)
UNION ALL
SELECT NULL, {listed(VALUE_COLUMNS)} FROM g, range(copies) WHERE n IS DISTINCT FROM 1
"""


def merge_duplicate_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source keys of claims_db that repeat and match a full copy of it."""
    src = read_table(spark, data_dir, "claims_db")
    return merge.merge_conflicts(_claims_copy(spark, data_dir), src, KEY)


MERGE_DUPLICATE_GUARD_SQL = """
WITH s AS (SELECT id, count(*) AS c FROM claims_db WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
     t AS (SELECT id, count(*) AS c FROM claims_db WHERE id IS NOT NULL GROUP BY id)
SELECT s.id, s.c AS source_copies, t.c AS target_copies FROM s JOIN t ON s.id = t.id
"""


def merge_then_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge complaints into its replica, write, read back and validate."""
    s, r = _pair(spark, data_dir)
    return validation.merge_then_validate(r, s, KEY, work_dir(spark, "merge-then-validate"))


MERGE_THEN_VALIDATE_SQL = f"""
WITH merged AS ({MERGE_UPSERT_SQL}),
c AS (SELECT (SELECT count(*) FROM complaints) AS source_rows, (SELECT count(*) FROM merged) AS target_rows,
      (SELECT count(*) FROM (SELECT * FROM complaints EXCEPT ALL SELECT * FROM merged)) AS missing_rows,
      (SELECT count(*) FROM (SELECT * FROM merged EXCEPT ALL SELECT * FROM complaints)) AS extra_rows)
SELECT CAST(source_rows AS BIGINT) AS source_rows, CAST(target_rows AS BIGINT) AS target_rows,
       CAST(missing_rows AS BIGINT) AS missing_rows, CAST(extra_rows AS BIGINT) AS extra_rows,
       source_rows = target_rows AS count_ok, missing_rows = 0 AS scan_ok
FROM c
"""


def merge_idempotence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three upserts of the same source; the replica stops changing after the first."""
    s, r = _pair(spark, data_dir)
    return validation.merge_idempotence(r, s, KEY, work_dir(spark, "merge-idempotence"))


def incremental_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-by-year backfill of complaints (2016-2024) with a check after each step."""
    s = read_table(spark, data_dir, "complaints")
    return validation.incremental_backfill(s, KEY, "opened", list(range(2016, 2025)),
                                           work_dir(spark, "backfill"))


INCREMENTAL_BACKFILL_SQL = """
SELECT CAST(y - 2015 AS INTEGER) AS step, CAST(y AS INTEGER) AS cutoff_year,
       (SELECT count(*) FROM complaints WHERE opened < make_timestamp(CAST(y + 1 AS BIGINT), 1, 1, 0, 0, 0)) AS rows,
       CAST(0 AS BIGINT) AS missing_rows
FROM range(2016, 2025) t(y)
"""


def merge_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an upsert of complaints into its replica would do, counted."""
    s, r = _pair(spark, data_dir)
    return merge.merge_action_counts(r, s, KEY)


MERGE_ACTION_COUNTS_SQL = f"""
SELECT
  (SELECT count(*) FROM complaints s WHERE s.id IS NULL
      OR NOT EXISTS (SELECT 1 FROM replica_complaints t WHERE t.id = s.id)) AS inserted,
  (SELECT count(*) FROM replica_complaints t JOIN complaints s ON t.id = s.id
      WHERE {any_differs('t', 's', VALUE_COLUMNS)}) AS updated_changed,
  (SELECT count(*) FROM replica_complaints t JOIN complaints s ON t.id = s.id
      WHERE NOT ({any_differs('t', 's', VALUE_COLUMNS)})) AS updated_same,
  (SELECT count(*) FROM replica_complaints t WHERE t.id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM complaints s WHERE s.id = t.id)) AS kept,
  (SELECT count(*) FROM replica_complaints WHERE id IS NULL) AS null_key_target,
  (SELECT count(*) FROM complaints WHERE id IS NULL) AS null_key_source
"""


def changed_columns_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """For replica rows whose complaint still exists, the columns that changed."""
    s, r = _pair(spark, data_dir)
    return diff.changed_columns_by_key(s, r, KEY)


CHANGED_COLUMNS_BY_KEY_SQL = f"""
SELECT t.id, list_filter([{", ".join(f"CASE WHEN t.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in VALUE_COLUMNS)}],
                         lambda x: x IS NOT NULL) AS changed
FROM replica_complaints t JOIN complaints s ON t.id = s.id
WHERE {any_differs('t', 's', VALUE_COLUMNS)}
"""


def key_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key coverage between complaints and its replica."""
    s, r = _pair(spark, data_dir)
    return diff.key_presence(s, r, KEY)


KEY_PRESENCE_SQL = """
WITH s AS (SELECT DISTINCT id FROM complaints WHERE id IS NOT NULL),
     r AS (SELECT DISTINCT id FROM replica_complaints WHERE id IS NOT NULL)
SELECT (SELECT count(*) FROM s WHERE id NOT IN (SELECT id FROM r)) AS only_source,
       (SELECT count(*) FROM r WHERE id NOT IN (SELECT id FROM s)) AS only_replica,
       (SELECT count(*) FROM s WHERE id IN (SELECT id FROM r)) AS both,
       (SELECT count(*) FROM complaints WHERE id IS NULL) AS null_source,
       (SELECT count(*) FROM replica_complaints WHERE id IS NULL) AS null_replica
"""


def deleted_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica rows whose complaint is gone from the source."""
    s, r = _pair(spark, data_dir)
    return diff.deleted_source_keys(s, r, KEY)


DELETED_SOURCE_KEYS_SQL = """
SELECT * FROM replica_complaints t
WHERE t.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM complaints s WHERE s.id = t.id)
"""


def null_key_replica_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica rows that lost their key, grouped with their number of copies."""
    _, r = _pair(spark, data_dir)
    return diff.null_key_rows(r, KEY)


NULL_KEY_REPLICA_ROWS_SQL = f"""
SELECT {listed(VALUE_COLUMNS)}, count(*) AS copies FROM replica_complaints WHERE id IS NULL
GROUP BY {listed(VALUE_COLUMNS)}
"""


def snapshot_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted, updated and deleted keys from the replica's snapshot to the source."""
    s, r = _pair(spark, data_dir)
    return diff.snapshot_change_set(r, s, KEY)


SNAPSHOT_CHANGE_SET_SQL = f"""
WITH old AS (SELECT * FROM replica_complaints WHERE id IS NOT NULL)
SELECT {listed(COMPLAINT_COLUMNS, 'n.')}, 'insert' AS change FROM complaints n
WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.id = n.id)
UNION ALL
SELECT {listed(COMPLAINT_COLUMNS, 'o.')}, 'delete' FROM old o
WHERE NOT EXISTS (SELECT 1 FROM complaints n WHERE n.id = o.id)
UNION ALL
SELECT {listed(COMPLAINT_COLUMNS, 'n.')}, 'update' FROM complaints n
WHERE EXISTS (SELECT 1 FROM old o WHERE o.id = n.id AND ({any_differs('o', 'n', VALUE_COLUMNS)}))
"""


def company_replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing from and extra in the replica, per insurer."""
    s, r = _pair(spark, data_dir)
    return diff.grouped_drift(s, r, "company")


COMPANY_REPLICA_DRIFT_SQL = f"""
WITH u AS (SELECT *, 1 AS a, 0 AS b FROM complaints UNION ALL SELECT *, 0, 1 FROM replica_complaints),
g AS (SELECT {listed(COMPLAINT_COLUMNS)}, sum(a) - sum(b) AS d FROM u GROUP BY {listed(COMPLAINT_COLUMNS)})
SELECT company, CAST(sum(greatest(d, 0)) AS BIGINT) AS missing_rows, CAST(sum(greatest(-d, 0)) AS BIGINT) AS extra_rows
FROM g WHERE d <> 0 GROUP BY company
"""


def column_profile_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null and distinct counts of every column, source beside replica."""
    s, r = _pair(spark, data_dir)
    return profile.column_profile_compare(s, r)


COLUMN_PROFILE_COMPARE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  (SELECT count({c}) FROM complaints) AS source_non_null, (SELECT count({c}) FROM replica_complaints) AS replica_non_null,
  (SELECT count(DISTINCT {c}) FROM complaints) AS source_distinct,
  (SELECT count(DISTINCT {c}) FROM replica_complaints) AS replica_distinct,
  (SELECT count({c}) FROM complaints) = (SELECT count({c}) FROM replica_complaints)
  AND (SELECT count(DISTINCT {c}) FROM complaints) = (SELECT count(DISTINCT {c}) FROM replica_complaints) AS matches"""
    for c in COMPLAINT_COLUMNS)


def lake_db_content_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The database copy against the lake table by content, without the
    separately generated ``id``; lake notes are cut to the database's 4000
    characters and database amounts read as doubles."""
    lake = read_table(spark, data_dir, "complaints")
    db = read_table(spark, data_dir, "claims_db")
    right = lake.drop("id").withColumn("notes", F.substring("notes", 1, 4000))
    left = align_to_schema(db.drop("id"), right.schema)
    out = diff.surplus_rows(left, right)
    return out.withColumn("side", F.when(F.col("side") == "left", "db_only").otherwise("lake_only"))


LAKE_DB_CONTENT_DIFF_SQL = f"""
WITH l AS (SELECT {listed(VALUE_COLUMNS).replace('recovery', 'CAST(recovery AS DOUBLE) AS recovery')}, 1 AS a, 0 AS b FROM claims_db),
r AS (SELECT {listed(VALUE_COLUMNS).replace('notes', 'substring(notes, 1, 4000) AS notes')}, 0 AS a, 1 AS b FROM complaints),
g AS (SELECT {listed(VALUE_COLUMNS)}, sum(a) AS a, sum(b) AS b FROM (SELECT * FROM l UNION ALL SELECT * FROM r)
      GROUP BY {listed(VALUE_COLUMNS)})
SELECT {listed(VALUE_COLUMNS)}, CASE WHEN a > b THEN 'db_only' ELSE 'lake_only' END AS side,
       CAST(abs(a - b) AS BIGINT) AS n
FROM g WHERE a <> b
"""


def sampled_diff_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both difference sizes estimated from a 1% sample of ids."""
    s, r = _pair(spark, data_dir)
    return profile.sampled_diff_estimate(s, r, KEY, 0.01)


def bucket_checksum_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-id-range counts and checksums of complaints and its replica."""
    s, r = _pair(spark, data_dir)
    return profile.bucket_checksum_compare(s, r, "id", 256)


def align_to_target_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """claims_db aligned to complaints' column order and types."""
    return align_to_schema(read_table(spark, data_dir, "claims_db"),
                           read_table(spark, data_dir, "complaints").schema)


ALIGN_TO_TARGET_SCHEMA_SQL = f"""
SELECT {listed(COMPLAINT_COLUMNS).replace('recovery', 'CAST(recovery AS DOUBLE) AS recovery')} FROM claims_db
"""


def schema_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column schema comparison of complaints and claims_db."""
    from replisync.operators.align import schema_compare as compare
    return compare(spark, read_table(spark, data_dir, "complaints").schema,
                   read_table(spark, data_dir, "claims_db").schema)
