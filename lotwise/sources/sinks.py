"""Writing tables as whole-dataset versions that are published atomically.

A dataset ``<base>/<name>`` holds version folders, each written by one
attempt (``v=<n>-<attempt>``), and a ``_published`` folder with one small
marker file per published version, created only after the version's data is
complete. Readers take the highest published version, so they see either
the old or the new dataset, never a partial one. Nothing is overwritten or
deleted: publishing a version that is already published is a no-op, which
makes replays (a streaming batch written twice) harmless, and older versions
stay readable until a retention job outside the library removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _join(*parts: str) -> str:
    return "/".join(s.rstrip("/") for s in parts)


def published_versions(spark: SparkSession, base: str, name: str) -> dict[int, str]:
    """Published version number -> data folder."""
    fs, marks = _jpath(spark, _join(base, name, "_published"))
    if not fs.exists(marks):
        return {}
    out = {}
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(marks):
        fname = status.getPath().getName()
        if not fname.isdigit():
            continue
        stream = fs.open(status.getPath())
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            folder = reader.readLine()
        finally:
            stream.close()
        if folder:
            out[int(fname)] = _join(base, name, folder.strip())
    return out


def current_version(spark: SparkSession, base: str, name: str) -> int | None:
    versions = published_versions(spark, base, name)
    return max(versions) if versions else None


def dataset_path(spark: SparkSession, base: str, name: str) -> str:
    """Folder of the newest published version of dataset ``name``."""
    versions = published_versions(spark, base, name)
    if not versions:
        raise FileNotFoundError(f"no published version of {name} under {base}")
    return versions[max(versions)]


def _publish(spark: SparkSession, base: str, name: str, version: int, folder: str) -> bool:
    fs, mark = _jpath(spark, _join(base, name, "_published", f"{version:020d}"))
    if fs.exists(mark):
        return False
    out = fs.create(mark, False)
    try:
        out.write(bytearray(folder.encode("utf-8")))
    finally:
        out.close()
    return True


def write_table(
    df: DataFrame, base: str, name: str, fmt: str = "parquet", version: int | None = None
) -> str:
    """Write ``df`` as a new version of dataset ``name`` and publish it.

    ``version`` pins the version number (for example a streaming batch id);
    if that version is already published the write is skipped. By default
    the version is one above the newest published one. Returns the folder of
    the published version.
    """
    spark = df.sparkSession
    versions = published_versions(spark, base, name)
    if version is None:
        version = (max(versions) + 1) if versions else 0
    elif version in versions:
        return versions[version]
    folder = f"v={version}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(_join(base, name, folder))
    if not _publish(spark, base, name, version, folder):
        return published_versions(spark, base, name)[version]
    return _join(base, name, folder)


def read_table(spark: SparkSession, base: str, name: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read the newest published version of dataset ``name``."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(dataset_path(spark, base, name))


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the session's shared checkpoint folder,
    for jobs that write results and read them back."""
    from lotwise.session import ensure_checkpoint_dir

    return _join(ensure_checkpoint_dir(spark), f"lotwise-{purpose}-{uuid.uuid4().hex[:12]}")
