"""Output folders that a new run replaces.

Each run writes into a hidden folder first and shows it as ``run=<id>`` when it is
complete.  Runs before it are then hidden again, as ``_run-<id>``.  Spark passes over hidden folders, so a plain read of the output folder gives
the newest run and nothing else, a run that dies half-way is never seen, and no
earlier output is deleted.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from songlytics.session import new_run_id

RUN_PREFIX = "run="


def _folder(spark: SparkSession, path: str):
    """The file system of a path, and the path as it knows it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _hidden(run: str) -> str:
    return "_" + run.replace("=", "-")  # Spark reads folders with an equals sign whatever they begin with


def _visible(spark: SparkSession, out_dir: str) -> list[str]:
    fs, path = _folder(spark, out_dir)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(name for name in names if not name.startswith(("_", ".")))


def _rename(spark: SparkSession, out_dir: str, old: str, new: str) -> None:
    fs, source = _folder(spark, os.path.join(out_dir, old))
    if not fs.rename(source, _folder(spark, os.path.join(out_dir, new))[1]):
        raise OSError(f"could not rename {old} to {new} in {out_dir}")


def replace_output(spark: SparkSession, out_dir: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill a new run's folder, show it in place of earlier runs, and return its path.

    Refuses a folder that holds anything but runs, as that is someone else's.
    """
    others = [name for name in _visible(spark, out_dir) if not name.startswith(RUN_PREFIX)]
    if others:
        raise FileExistsError(f"{out_dir} holds other files than earlier runs: {', '.join(others[:3])}")
    run = RUN_PREFIX + new_run_id()
    write(os.path.join(out_dir, _hidden(run)))
    _rename(spark, out_dir, _hidden(run), run)
    for name in _visible(spark, out_dir):
        if name < run:  # ids sort by time; a later run stays
            _rename(spark, out_dir, name, _hidden(name))
    return os.path.join(out_dir, run)


def latest_run_folder(spark: SparkSession, out_dir: str) -> str | None:
    """The newest run's folder under ``out_dir``, or None."""
    runs = [name for name in _visible(spark, out_dir) if name.startswith(RUN_PREFIX)]
    return os.path.join(out_dir, runs[-1]) if runs else None


def replace_table(table: DataFrame, out_dir: str) -> DataFrame:
    """Write a table as Parquet in place of an earlier run's, and read it back."""
    run = replace_output(table.sparkSession, out_dir, lambda path: table.write.parquet(path))
    return table.sparkSession.read.schema(table.schema).parquet(run)
