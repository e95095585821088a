"""Streaming extracts: arrivals in several rounds with restarts from the checkpoint."""

import os

from landing_files import write_object

from feedyard.streaming.extract import (StreamRun, age_average, read_extract, record_counts,
                                        stream_age_average, stream_extract, stream_record_counts)

OBJECTS = [
    ("id_data/2024-03-01", "a.csv", "ID,DATA\n1,one\n2,\"two\nlines\"\n"),
    ("id_data/2024-03-01", "b.csv", "DATA,ID\nthree,3\n"),
    ("id_data/2024-03-02", "c.csv", "id,DATA\n4,four\n"),
    ("employees/2024-03-02", "d.csv", "ID,DATA,NAME,AGE,GENDER\nE1,x,A, 30,Female\nE2,y,B,4O,Male\n"),
    ("id_data/2024-03-03", "e.csv", "ID,DATA\n"),
    ("employees/2024-03-03", "f.csv", "NAME,ID,DATA,AGE,GENDER\nC,E3,z,50,Female\nD,E4,w,,\n"),
]


def arrive(root, upto, start=0):
    for folder, name, text in OBJECTS[start:upto]:
        write_object(os.path.join(root, "landing", folder), name, text)


def run_rounds(spark, tmp_path, start, glob):
    root = str(tmp_path / "landing-zone")
    run = StreamRun(source=os.path.join(root, glob), checkpoint=str(tmp_path / "ckpt"))
    for lo, hi in [(0, 2), (2, 3), (3, 6)]:
        arrive(root, hi, lo)
        start(run).awaitTermination()
    # A re-upload of a path already read is not read again.
    write_object(os.path.join(root, "landing", "id_data/2024-03-01"), "a.csv", "ID,DATA\n9,changed\n")
    start(run).awaitTermination()
    return run


def test_stream_extract_survives_restarts(spark, tmp_path):
    target = str(tmp_path / "out")
    run_rounds(spark, tmp_path, lambda run: stream_extract(spark, run, target), "landing/id_data/*/*.csv")
    got = sorted(tuple(r) for r in read_extract(spark, target).collect())
    assert got == [("1", "one"), ("2", "two\nlines"), ("3", "three")]
    unusable = spark.read.option("header", True).option("recursiveFileLookup", True).csv(
        str(tmp_path / "ckpt" / "unusable"))
    assert [os.path.basename(r.path) for r in unusable.collect()] == ["c.csv"]


def test_stream_record_counts(spark, tmp_path):
    run = run_rounds(spark, tmp_path, lambda run: stream_record_counts(spark, run), "landing/*/*/*.csv")
    got = sorted((r.feed, str(r.batch_date), r.objects, r.records) for r in record_counts(spark, run).collect())
    assert got == [("employees", "2024-03-02", 1, 2), ("employees", "2024-03-03", 1, 2),
                   ("id_data", "2024-03-01", 2, 3), ("id_data", "2024-03-02", 1, 1),
                   ("id_data", "2024-03-03", 1, 0)]


def test_stream_age_average(spark, tmp_path):
    run = run_rounds(spark, tmp_path, lambda run: stream_age_average(spark, run), "landing/employees/*/*.csv")
    got = sorted(((r.GENDER or ""), r.n_valid, r.avg_age) for r in age_average(spark, run).collect())
    assert got == [("", 0, None), ("Female", 2, 40.0), ("Male", 0, None)]


def test_capped_stream_keeps_at_most_cap_rows_per_batch(spark, tmp_path):
    import glob as globmod
    target = str(tmp_path / "capped")
    run_rounds(spark, tmp_path, lambda run: stream_extract(spark, run, target, row_cap=2), "landing/id_data/*/*.csv")
    batches = sorted(globmod.glob(os.path.join(target, "batch=*")))
    assert len(batches) >= 2
    all_rows = {("1", "one"), ("2", "two\nlines"), ("3", "three")}
    total = 0
    for b in batches:
        got = [tuple(r) for r in read_extract(spark, b).collect()]
        assert len(got) <= 2 and set(got) <= all_rows
        total += len(got)
    assert total == len(read_extract(spark, target).collect())


def test_stream_lists_folders_and_keeps_to_its_pattern(spark, tmp_path):
    root = str(tmp_path / "landing-zone")
    arrive(root, 6)
    write_object(os.path.join(root, "landing", "id_data"), "stray.csv", "ID,DATA\n7,stray\n")
    write_object(os.path.join(root, "landing", "id_data/2024-03-01"), "a.csv.part", "ID,DATA\n8,part\n")
    for i in range(100):
        write_object(os.path.join(root, "landing", "id_data/2024-03-04"), f"{i}.csv", f"ID,DATA\nn{i},x\n")
    run = StreamRun(source=os.path.join(root, "landing/id_data/*/*.csv"), checkpoint=str(tmp_path / "ckpt"))
    query = stream_extract(spark, run, str(tmp_path / "out"))
    query.awaitTermination()
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(stage) for job in status.getJobIdsForGroup(str(query.runId)) for stage in status.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= 64
    got = {r.ID for r in read_extract(spark, str(tmp_path / "out")).collect()}
    assert got == {"1", "2", "3"} | {f"n{i}" for i in range(100)}
