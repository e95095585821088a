"""Object-store settings: values from arguments or environment, secrets never shown."""

from feedyard.session import (Secret, apply_settings, cos_settings, job_session, redact,
                              s3a_bucket_settings, s3a_settings)
from feedyard.sources.landing import LandingScan


def test_s3a_settings_from_environment(monkeypatch):
    # Made-up endpoint and keys for the test.
    monkeypatch.setenv("FEEDYARD_S3A_ENDPOINT", "https://objects.example.invalid")
    monkeypatch.setenv("FEEDYARD_S3A_ACCESS_KEY", "made-up-access")
    monkeypatch.setenv("FEEDYARD_S3A_SECRET_KEY", "made-up-secret")
    s = s3a_settings()
    assert s["spark.hadoop.fs.s3a.endpoint"] == "https://objects.example.invalid"
    assert s["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert isinstance(s["spark.hadoop.fs.s3a.secret.key"], Secret)
    assert "made-up-secret" not in repr(s)
    assert redact("failed with made-up-secret and made-up-access", s) == "failed with *** and ***"


def test_bucket_settings_stay_with_their_bucket():
    a = s3a_bucket_settings("test-bucket", endpoint="https://a.example.invalid", access_key="k1", secret_key="s1")
    b = s3a_bucket_settings("other-bucket", endpoint="https://b.example.invalid", access_key="k2", secret_key="s2")
    assert all(k.startswith("spark.hadoop.fs.s3a.bucket.test-bucket.") for k in a)
    assert all(k.startswith("spark.hadoop.fs.s3a.bucket.other-bucket.") for k in b)
    assert not set(a) & set(b)


def test_cos_settings_and_builder():
    s = cos_settings("service", endpoint="https://cos.example.invalid", api_key="made-up-key")
    assert s["spark.hadoop.fs.cos.service.endpoint"] == "https://cos.example.invalid"
    assert s["spark.hadoop.fs.cos.impl"].endswith("ObjectStoreFileSystem")

    class Builder:
        def __init__(self):
            self.conf = {}

        def config(self, k, v):
            self.conf[k] = v
            return self

    b = apply_settings(Builder(), s)
    assert b.conf["spark.hadoop.fs.cos.service.iam.api.key"] == "made-up-key"
    assert type(b.conf["spark.hadoop.fs.cos.service.iam.api.key"]) is str


def test_job_session_is_exact_case_and_isolated(spark):
    child = job_session(spark, time_zone="Asia/Tokyo")
    assert child.conf.get("spark.sql.caseSensitive") == "true"
    assert child.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert child.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")


def test_listing_many_objects_takes_few_tasks(spark, tmp_path):
    for i in range(200):
        (tmp_path / f"{i}.csv").write_text("ID,DATA\n1,a\n")
    sc = spark.sparkContext
    sc.setJobGroup("listing", "list many objects")
    try:
        assert len(LandingScan(spark, str(tmp_path / "*.csv")).listed) == 200
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stages = [status.getStageInfo(stage) for job in status.getJobIdsForGroup("listing") for stage in status.getJobInfo(job).stageIds]
    assert stages and sum(stage.numTasks for stage in stages) <= 64


def test_listing_takes_no_more_tasks_than_cores(spark):
    from feedyard.session import LISTING, job_session
    assert 1 <= int(job_session(spark).conf.get(LISTING)) <= spark.sparkContext.defaultParallelism
