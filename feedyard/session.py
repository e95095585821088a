"""Session helpers: per-job sessions, the shared scratch folder and object-store settings."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Spark lists many paths with one task per path, up to 10,000 tasks, and each of them reports to the
# driver. More tasks than run at once only add to that, so there are as many as cores, within this limit.
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 64


def job_session(spark: SparkSession, *, case_sensitive: bool = True,
                time_zone: str | None = None) -> SparkSession:
    """A child session for one job.

    Column names resolve in exact case (``ID`` and ``id`` are different columns) and,
    when given, timestamps render in ``time_zone``. The caller's session keeps its own
    settings and views; both share one SparkContext, so jobs on either run side by side.
    Listing many objects takes a task per core, at most ``LISTING_TASKS``, unless the caller's
    session sets another number.
    """
    child = spark.newSession()
    child.conf.set(LISTING, str(max(1, min(LISTING_TASKS, spark.sparkContext.defaultParallelism))))
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            child.conf.set(key, value)
    child.conf.set("spark.sql.caseSensitive", "true" if case_sensitive else "false")
    if time_zone:
        child.conf.set("spark.sql.session.timeZone", time_zone)
    return child


def is_job_session(spark: SparkSession) -> bool:
    """Whether ``spark`` has what :func:`job_session` sets for exact names and listings."""
    return spark.conf.get("spark.sql.caseSensitive", "false").lower() == "true" and LISTING in spark.conf.getAll


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory).
    Only when neither is set and Spark runs on one machine, a fresh local folder is taken
    and registered as the checkpoint directory. On a cluster that is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="feedyard-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s (single machine only)", root)
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() needs the directory on the SparkContext as well.
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------------------
# Object-store settings. Each function returns Spark builder settings; values come
# from the arguments or from the environment, never from job text. Apply them on the
# builder (``apply_settings``): keys set on a running session do not reach Hadoop.
# ---------------------------------------------------------------------------

class Secret(str):
    """A string that never shows its value in repr, logs or error text."""

    def __repr__(self) -> str:
        return "Secret('***')"

    def __str__(self) -> str:
        return "***"

    def __format__(self, spec: str) -> str:
        return "***"


def _pick(value: str | None, env: str, *, secret: bool = False) -> str | None:
    v = value if value is not None else os.environ.get(env)
    if v is None:
        return None
    return Secret(v) if secret else v


def s3a_settings(*, endpoint: str | None = None, access_key: str | None = None,
                 secret_key: str | None = None, path_style: bool = True,
                 env_prefix: str = "FEEDYARD_S3A_") -> dict[str, str]:
    """One endpoint and identity for every ``s3a://`` bucket."""
    out = {
        "spark.hadoop.fs.s3a.endpoint": _pick(endpoint, env_prefix + "ENDPOINT"),
        "spark.hadoop.fs.s3a.access.key": _pick(access_key, env_prefix + "ACCESS_KEY", secret=True),
        "spark.hadoop.fs.s3a.secret.key": _pick(secret_key, env_prefix + "SECRET_KEY", secret=True),
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
        "spark.hadoop.fs.s3a.aws.credentials.provider":
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
    }
    return {k: v for k, v in out.items() if v is not None}


def s3a_bucket_settings(bucket: str, *, endpoint: str | None = None,
                        access_key: str | None = None, secret_key: str | None = None,
                        env_prefix: str | None = None) -> dict[str, str]:
    """Endpoint and identity scoped to one ``s3a://`` bucket; other buckets never see them."""
    prefix = env_prefix or "FEEDYARD_S3A_" + bucket.upper().replace("-", "_").replace(".", "_") + "_"
    base = f"spark.hadoop.fs.s3a.bucket.{bucket}."
    out = {
        base + "endpoint": _pick(endpoint, prefix + "ENDPOINT"),
        base + "access.key": _pick(access_key, prefix + "ACCESS_KEY", secret=True),
        base + "secret.key": _pick(secret_key, prefix + "SECRET_KEY", secret=True),
        base + "aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
    }
    return {k: v for k, v in out.items() if v is not None}


def cos_settings(service: str, *, endpoint: str | None = None, access_key: str | None = None,
                 secret_key: str | None = None, api_key: str | None = None,
                 env_prefix: str = "FEEDYARD_COS_") -> dict[str, str]:
    """``cos://<bucket>.<service>/`` URIs through the open-source Stocator connector."""
    base = f"spark.hadoop.fs.cos.{service}."
    out = {
        "spark.hadoop.fs.stocator.scheme.list": "cos",
        "spark.hadoop.fs.stocator.cos.scheme": "cos",
        "spark.hadoop.fs.cos.impl": "com.ibm.stocator.fs.ObjectStoreFileSystem",
        "spark.hadoop.fs.stocator.cos.impl": "com.ibm.stocator.fs.cos.COSAPIClient",
        base + "endpoint": _pick(endpoint, env_prefix + "ENDPOINT"),
        base + "access.key": _pick(access_key, env_prefix + "ACCESS_KEY", secret=True),
        base + "secret.key": _pick(secret_key, env_prefix + "SECRET_KEY", secret=True),
        base + "iam.api.key": _pick(api_key, env_prefix + "API_KEY", secret=True),
    }
    return {k: v for k, v in out.items() if v is not None}


def apply_settings(builder: SparkSession.Builder, settings: dict[str, str]) -> SparkSession.Builder:
    """Put connector settings on a session builder, where Hadoop picks them up."""
    for key, value in settings.items():
        builder = builder.config(key, str.__str__(value))
    return builder


def redact(text: str, settings: dict[str, str]) -> str:
    """Remove every secret value in ``settings`` from a message."""
    for value in settings.values():
        if isinstance(value, Secret) and value:
            text = text.replace(str.__str__(value), "***")
    return text
