"""Listing parsing, bronze ingestion, decoding and feature-store bookkeeping."""

import datetime as dt
import os
import tempfile
import zlib
import struct

import pytest
from pyspark.sql import functions as F

from texspark.operators import store
from texspark.plans import log_jobs
from texspark.sources import bronze, files

ROOT = "file:/data/mri"


def _png_gray(rows):
    """A minimal valid 8-bit gray PNG built for the test."""
    h, w = len(rows), len(rows[0])
    raw = b"".join(b"\x00" + bytes(r) for r in rows)

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


@pytest.fixture(scope="module")
def listing(spark):
    png = _png_gray([[0, 10, 20], [30, 40, 50]])
    ts = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    rows = [
        (f"{ROOT}/c1/yes/a.JPG", png), (f"{ROOT}/c1/yes/b.v2.png", png), (f"{ROOT}/c1/yes/c.txt", b"text"),
        (f"{ROOT}/c1/yes/sub/d.png", png), (f"{ROOT}/c1/YES/e.png", png), (f"{ROOT}/c1/no/a.png", png),
        (f"{ROOT}/c2/yes/a.JPG", png), (f"{ROOT}/c2/no/empty.png", b""), (f"{ROOT}/c2/no/broken.png", png[:20]),
        (f"{ROOT}/c2/no/x.png.bak", png), (f"{ROOT}/c2/no/noext", png), (f"{ROOT}/c2/root.png", png),
        (f"{ROOT}/c2/no/scan-{'-' * 150}ü.png", png),
    ]
    return spark.createDataFrame([(p, ts, len(c), bytearray(c)) for p, c in rows],
                                 "path string, modification_time timestamp, length bigint, content binary")


def test_ids_and_extensions(listing):
    got = {r["path"].split("/data/mri/")[1]: (r["image_id"], r["label"])
           for r in files.derive_id_and_label(listing, ROOT).collect()}
    assert got["c1/yes/a.JPG"] == ("a", 1) and got["c1/yes/b.v2.png"] == ("b.v2", 1)
    assert "c1/yes/c.txt" not in got and "c1/yes/sub/d.png" not in got and "c1/YES/e.png" not in got
    assert "c2/no/x.png.bak" not in got and "c2/no/noext" not in got and "c2/root.png" not in got
    dup = {r["image_id"]: r for r in files.duplicate_image_ids(listing, ROOT).collect()}
    assert dup["a"]["files"] == 3 and dup["a"]["labels"] == 2 and dup["a"]["collections"] == 2


def test_scan_fails_without_images(spark, listing):
    assert files.scan_image_folders(listing, ROOT).count() == 10
    with pytest.raises(ValueError):
        files.scan_image_folders(listing.where(F.col("path").endswith(".txt")), ROOT)


def _encoded(spark, kind):
    """A patterned colour picture in the given format, made for the test with Java's image writers."""
    jvm = spark.sparkContext._jvm
    picture = jvm.java.awt.image.BufferedImage(24, 24, 1)
    for x in range(24):
        for y in range(24):
            picture.setRGB(x, y, (x * 7919 + y * 104729) % (1 << 24))
    out = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(picture, kind, out)
    return bytes(out.toByteArray())


def test_bronze_second_run_adds_nothing(spark, listing):
    base = tempfile.mkdtemp(prefix="bronze-test-")
    first = bronze.ingest_bronze(listing, ROOT, f"{base}/bronze", f"{base}/status")
    got = {r["rel_path"]: r["candidates"] for r in first.collect()}
    assert got["yes/a.JPG"] == 2 and got["no/a.png"] == 1 and len(got) == 6
    again = bronze.ingest_bronze(listing, ROOT, f"{base}/bronze", f"{base}/status")
    assert again.count() == 0
    assert spark.read.parquet(f"{base}/bronze").count() == 6
    status = spark.read.parquet(f"{base}/status")
    assert status.where("status = 'uploaded'").count() == 6
    assert status.count() == 2 * 7


def test_bronze_chooses_files_without_their_bytes(spark, listing, tmp_path):
    plan = bronze.bronze_candidates(listing, ROOT)._jdf.queryExecution().optimizedPlan().toString()
    assert "content" not in plan.split("Project")[1]
    listing.union(listing).write.parquet(f"{tmp_path}/twice")
    stored = bronze.ingest_bronze(spark.read.parquet(f"{tmp_path}/twice"), ROOT, f"{tmp_path}/bronze")
    assert {r["rel_path"]: r["candidates"] for r in stored.collect()} == {
        r["rel_path"]: 2 * r["candidates"] for r in bronze.bronze_candidates(listing, ROOT).collect()}
    bytes_of = {r["path"]: r["content"] for r in listing.collect()}
    assert all(r["content"] == bytes_of[r["source_path"]] for r in spark.read.parquet(f"{tmp_path}/bronze").collect())


def test_backfill_rerun_adds_nothing(spark, sf001):
    snaps = spark.read.parquet(os.path.join(sf001, "store_snapshots.parquet"))
    runs = spark.read.parquet(os.path.join(sf001, "backfill_runs.parquet"))
    now = dt.datetime(2026, 6, 15, 12, 30, tzinfo=dt.timezone.utc)
    base = tempfile.mkdtemp(prefix="backfill-test-")
    first = log_jobs.run_backfill(snaps, runs, now, f"{base}/store", f"{base}/status").collect()
    assert first and all(r["rows"] > 0 for r in first)
    assert {r["new_status"] for r in first} <= {"Complete", "Incomplete"}
    end = now - dt.timedelta(hours=1)
    stored = spark.read.parquet(f"{base}/store")
    assert stored.where(F.col("event_ts") >= F.lit(end)).count() == 0
    assert stored.where(F.col("event_ts") < F.lit(dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))).count() == 0
    second = log_jobs.run_backfill(snaps, runs, now, f"{base}/store", f"{base}/status")
    assert second.count() == 0
    assert spark.read.parquet(f"{base}/store").count() == stored.count()
    complete = {r[0] for r in store.current_status(runs).where("status in ('Complete', 'Failed') and version = '1'")
                .select(F.to_date("window_start")).collect()}
    assert not complete & {r["day"] for r in first}


def test_conform_report_on_changed_schema(spark, sf001):
    snaps = spark.read.parquet(os.path.join(sf001, "store_snapshots.parquet"))
    changed = snaps.drop("raw_mean").withColumn("extra_col", F.lit(1)).withColumn("raw_std", F.lit("x"))
    rep = store.conform_report(changed).first()
    assert rep["missing_columns"] == ["raw_mean"]
    assert rep["extra_columns"] == ["created_ts", "extra_col"]
    assert rep["cast_failures"] == snaps.count()


def test_retrieve_features_point_in_time(spark):
    import datetime as _dt

    def t(hour):
        return _dt.datetime(2026, 3, 1, hour, tzinfo=_dt.timezone.utc)

    snaps = spark.createDataFrame(
        [("a", t(1), 1.0), ("a", t(5), 5.0), ("a", t(9), 9.0), ("b", t(3), 3.0), ("c", t(8), 8.0)],
        "image_id string, event_ts timestamp, f double")
    labels = spark.createDataFrame(
        [("a", t(0), 1), ("a", t(5), 0), ("a", t(7), 1), ("b", t(10), 1), ("c", t(2), 0), ("d", t(4), 1)],
        "image_id string, labelled_ts timestamp, label_value int")
    got = {(r["image_id"], r["labelled_ts"].hour): r["f"] for r in store.retrieve_features(labels, snaps).collect()}
    brute = {}
    for lid, lts, _v in labels.collect():
        prior = [(ets, f) for sid, ets, f in snaps.collect() if sid == lid and ets <= lts]
        brute[(lid, lts.hour)] = max(prior)[1] if prior else None
    assert got == brute


def test_real_folders_and_feature_tables(spark):
    from texspark.sources import tables

    root = tempfile.mkdtemp(prefix="folders-test-")
    png = _png_gray([[1, 2], [3, 4]])
    for rel in ("c1/yes/a.png", "c1/no/b.PNG", "c2/yes/sub/c.png"):
        os.makedirs(os.path.join(root, os.path.dirname(rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(png)
    listing = files.read_image_folders(spark, root)
    got = sorted(r["path"].split(root)[-1] for r in listing.collect())
    assert got == ["/c1/no/b.PNG", "/c1/yes/a.png"]
    ids = {r["image_id"]: r["label"] for r in files.derive_id_and_label(listing, "file:" + root).collect()}
    assert ids == {"a": 1, "b": 0}

    out = os.path.join(tempfile.mkdtemp(prefix="table-test-"), "t")
    tables.write_feature_table(spark.range(10).withColumn("label", F.lit(1)).repartition(3), out)
    assert tables.read_feature_table(spark, out).count() == 10
    with pytest.raises(ValueError):
        tables.read_feature_table(spark, tempfile.mkdtemp(prefix="empty-"))
    txt = os.path.join(root, "note.txt")
    with open(txt, "w") as fh:
        fh.write("x")
    with pytest.raises(ValueError):
        tables.read_feature_table(spark, txt)


def test_latest_labels_rules(spark):
    def t(hour):
        return dt.datetime(2026, 4, 2, hour, tzinfo=dt.timezone.utc)

    rows = [
        ("a", t(1), " Yes", "x"), ("a", t(2), "TRUE", "y"), ("a", t(2), "TRUE", "y"),
        ("b", t(1), "no", None), ("b", t(3), "1", "x"), ("b", t(3), "False", "z"),
        ("c", t(1), "unknown", "x"), ("c", t(2), "?", "x"), ("c", t(3), None, "x"), ("c", t(4), "tumour", "x"),
        ("d", t(5), "", "x"), ("e", t(1), "no_tumor", "x"), ("e", t(2), "tumor", "x"),
    ]
    df = spark.createDataFrame(rows, "image_id string, labelled_ts timestamp, label string, annotator string")
    got = {r["image_id"]: r for r in store.latest_labels(df).collect()}
    assert set(got) == {"a", "b", "e"}
    assert got["a"]["label_value"] == 1 and got["a"]["events"] == 2 and not got["a"]["relabelled"]
    assert got["b"]["label_value"] is None and got["b"]["events"] == 3 and got["b"]["relabelled"]
    assert got["e"]["label_value"] == 1 and got["e"]["relabelled"]


def _header_shape(content: bytes):
    """(height, width, channels) read from a PNG or BMP header, or None."""
    if content[:8] == b"\x89PNG\r\n\x1a\n" and len(content) >= 26:
        w, h = struct.unpack(">II", content[16:24])
        channels = {0: 1, 2: 3, 6: 4}.get(content[25])
        return (h, w, channels) if channels else None
    if content[:2] == b"BM" and len(content) >= 30:
        w, h = struct.unpack("<ii", content[18:26])
        bits = struct.unpack("<H", content[28:30])[0]
        return (abs(h), w, 3) if bits == 24 else None
    return None


def test_status_after_a_run_that_stopped_before_it(spark, sf001, tmp_path):
    listing = spark.read.parquet(f"{sf001}/image_files.parquet")
    stored = bronze.ingest_bronze(listing, ROOT, f"{tmp_path}/bronze").count()
    for _ in range(2):
        bronze.ingest_bronze(listing, ROOT, f"{tmp_path}/bronze", f"{tmp_path}/status")
    status = spark.read.parquet(f"{tmp_path}/status").groupBy("path").agg(F.count_if(F.col("status") == "uploaded").alias("n"))
    assert spark.read.parquet(f"{tmp_path}/bronze").count() == stored == status.filter("n = 1").count()
    assert status.filter("n > 1").count() == 0
