"""Run only the extract requests whose source objects changed since the last run.

A state folder remembers the objects that earlier runs saw, by path, size and modification time, and
the requests that they ran. It only grows by what changed. A refresh lists the sources, finds new,
replaced and vanished objects, and matches them with the globs of all requests at once.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.globs import plain_path_col, under_globs
from feedyard.plans.batch import run_requests
from feedyard.plans.requests import request_checks, to_extract
from feedyard.session import job_session, scratch_path

OBJECTS = "path string, size bigint, modified timestamp"
SEEN = OBJECTS + ", gone boolean, run bigint"
RAN = "request_id bigint, definition string, run bigint"


def no_such_path(err: Exception) -> bool:
    """True if Spark found nothing to read, for example in a table that isn't written yet."""
    return "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err)


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if not no_such_path(err):
            raise
        return spark.createDataFrame([], schema)


def list_objects(spark: SparkSession, sources: list[str]) -> DataFrame:
    """The objects that any of ``sources`` matches, from their listing: path, size, modified."""
    spark = job_session(spark)
    found = spark.createDataFrame([], OBJECTS)
    for source in sorted(set(sources)):
        try:
            listed = spark.read.format("binaryFile").load(source)
        except Exception as err:
            if not no_such_path(err):
                raise
            continue
        found = found.union(listed.select(plain_path_col("path"), "length", "modificationTime"))
    return found.dropDuplicates(["path"])


def changed_objects(listed: DataFrame, seen: DataFrame) -> DataFrame:
    """New, replaced and vanished objects, in the columns of ``seen`` without the run."""
    last = seen.groupBy("path").agg(F.max_by(F.struct("size", "modified", "gone"), "run").alias("last")).where("not last.gone").select("path", "last")
    both = listed.withColumn("now", F.struct("size", "modified")).select("path", "now").join(last, "path", "full")
    same = F.col("now.size").eqNullSafe(F.col("last.size")) & F.col("now.modified").eqNullSafe(F.col("last.modified"))
    return both.where(~same).select("path", "now.size", "now.modified", F.col("now").isNull().alias("gone"))


def _definition(row: dict) -> str:
    fields = {name: row.get(name) for name in ("source", "target", "columns", "row_cap", "order_by", "parts", "time_zone")}
    return hashlib.sha256(json.dumps(fields, sort_keys=True, default=list).encode()).hexdigest()


def refresh_requests(spark: SparkSession, requests: DataFrame, state: str, *, resolve=None, max_workers: int = 4) -> DataFrame:
    """Bring the targets of all acceptable requests up to date.

    Returns request_id, changed_objects, status and rows_written. A request runs if an object under
    its source is new, replaced or gone since the last refresh with the same ``state`` folder, if its
    own settings changed, or if its last run broke off. Other targets keep their files, and their
    status is ``unchanged``. One request's failure doesn't stop the others.

    The state is written last and the listing it holds was taken first. So a refresh that breaks off
    is repeated, and objects that arrive while it runs count for the next one.
    """
    accepted = {row.request_id for row in request_checks(requests).where("ok").collect()}
    rows = {row.request_id: row.asDict() for row in requests.collect() if row.request_id in accepted}
    sources = {key: to_extract(row, resolve).source for key, row in rows.items()}
    seen, ran = _table(spark, f"{state}/objects", SEEN), _table(spark, f"{state}/requests", RAN)
    run = (ran.agg(F.max("run")).first()[0] or 0) + 1

    changes_path = scratch_path(spark, "changes")
    changed_objects(list_objects(spark, list(sources.values())), seen).write.parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    counts = {row.request_id: row["count"] for row in under_globs(changes, sources).groupBy("request_id").count().collect()}
    known = {row.request_id: row.definition for row in ran.groupBy("request_id").agg(F.max_by("definition", "run").alias("definition")).collect()}
    due = {key for key in rows if counts.get(key) or known.get(key) != _definition(rows[key])}

    results = dict(run_requests(spark, requests, resolve=resolve, max_workers=max_workers, only=due))
    settled = [(key, _definition(rows[key]) if result.status == "written" or result.no_input else None, run) for key, result in results.items()]
    spark.createDataFrame(settled, RAN).write.mode("append").parquet(f"{state}/requests")
    changes.withColumn("run", F.lit(run).cast("bigint")).write.mode("append").parquet(f"{state}/objects")

    report = [(key, counts.get(key, 0), results[key].status if key in results else "unchanged",
               results[key].rows_written if key in results else None) for key in sorted(rows)]
    return spark.createDataFrame(report, "request_id bigint, changed_objects bigint, status string, rows_written bigint")
