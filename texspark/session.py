"""Session helpers: shipping this package to Python workers, shared scratch space, table access."""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_SHIPPED_ATTR = "_texspark_shipped"


def as_uri(path: str) -> str:
    return path if ("://" in path or path.startswith("file:")) else "file://" + path


def ship_package(spark: SparkSession) -> None:
    """Make ``texspark`` importable by the session's Python workers (once per context).

    Arrow tasks call helpers from this package, so workers need it on their
    path.  The package is zipped into the shared checkpoint folder, named by
    a hash of its source, and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    import pyarrow.fs as pafs

    buf = io.BytesIO()
    root = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(_PACKAGE_DIR):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    uri = as_uri(f"{checkpoint_root(spark)}/texspark-pkg/{code_fingerprint()}/texspark.zip")
    fs, path = pafs.FileSystem.from_uri(uri)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(buf.getvalue())
    sc.addPyFile(uri)
    setattr(sc, _SHIPPED_ATTR, True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The configured folder is used as given (and set as the context's
    checkpoint folder if none is set yet).  When nothing is configured and
    the session runs in local mode, a private folder is created and set, so
    single-machine runs and tests work unchanged; a cluster session must
    name a shared folder itself.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="texspark-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


_CODE_FINGERPRINT: list[str] = []


def code_fingerprint() -> str:
    """Hash of this package's source, so reused results never outlive the code that made them."""
    if not _CODE_FINGERPRINT:
        digest = hashlib.sha1()
        for folder, _dirs, files in sorted(os.walk(_PACKAGE_DIR)):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    with open(os.path.join(folder, name), "rb") as fh:
                        digest.update(name.encode() + fh.read())
        _CODE_FINGERPRINT.append(digest.hexdigest()[:16])
    return _CODE_FINGERPRINT[0]
