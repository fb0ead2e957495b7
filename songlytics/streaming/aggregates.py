"""Running catalog aggregates kept current as song files land.

Each aggregate is a stateful streaming aggregation in update mode: after a
micro-batch only the keys it changed are emitted, with their new totals.
They are written to ``batch_id=<n>`` under the output folder; rewriting a
batch after a restart replaces only that batch's own folder, so the sink is
idempotent and, with the checkpointed state, exactly-once.  The current
value of a key is its row from the highest batch (``read_current``).

State lives in RocksDB, which writes what a batch changed; Spark's default store copies
all its keys in every batch.  Its number of partitions is the stream's own: each has a
task in every batch, however small the file, so it must not grow with the tables.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songlytics.functions.text import STOP_WORDS, title_word_rows
from songlytics.operators.joins import genre_band_sums, genre_means
from songlytics.plans.catalog import KEY_CONFIDENCE_THRESHOLD
from songlytics.session import materialize
from songlytics.sources.songs import read_song_info
from songlytics.streaming.ingest import AVAILABLE_NOW
from songlytics.streaming.sources import line_stream

#: Settings that a new stream starts with; one that resumes keeps the store and partitions it has.
STATE_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STATE_SETTINGS`` while a stream starts, which copies the session's settings."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    try:
        for key, value in STATE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def catalog_value_updates(songs: DataFrame) -> DataFrame:
    """(count_name, value, first_seen, last_seen) for each value that a distinct count counts.

    Every row contributes the values it could add to each count: its
    non-empty artist id, its song id and its (artist, album) pair.  The
    stateful aggregate per value is partially aggregated in every task before
    the shuffle, so a hot value costs one row per task, and the state holds
    one entry per distinct value, as any exact distinct count must.  In a stream
    the current time is that of the micro-batch, replayed ones included: a value
    is new in a batch if it was first and last seen at the same time.  Fields
    never contain ``;``, so ``artist;album`` identifies an album exactly.
    """
    values = F.array(
        F.when(F.col("artist_id") != "",
               F.struct(F.lit("n_artists").alias("count_name"), F.col("artist_id").alias("value"))),
        F.struct(F.lit("n_songs").alias("count_name"), F.col("song_id").alias("value")),
        F.when((F.col("artist_id") != "") & (F.col("album") != ""),
               F.struct(F.lit("n_albums").alias("count_name"),
                        F.concat_ws(";", "artist_id", "album").alias("value"))))
    return (songs.select(F.explode(values).alias("v")).where(F.col("v").isNotNull())
            .select("v.count_name", "v.value", F.current_timestamp().alias("seen"))
            .groupBy("count_name", "value")
            .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")))


def key_count_updates(songs: DataFrame, threshold: float = KEY_CONFIDENCE_THRESHOLD) -> DataFrame:
    """(song_key, n) over rows whose key confidence exceeds the threshold."""
    return (songs.where(F.col("key_confidence").cast("double") > F.lit(float(threshold)))
            .groupBy("song_key").agg(F.count(F.lit(1)).alias("n")))


def genre_sum_updates(songs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, band, scaled, n_pairs): sums that genre means are made of.

    A song row counts as an artist's total of one row.  The state holds a row per
    term, so a file changes the terms of its own artists and no others.  The join sorts,
    as a broadcast would bring all terms to the driver for every file.
    """
    rows = songs.select("artist_id", F.col("artist_hotness").cast("double").alias("hotness_sum"),
                        F.lit(1).cast("long").alias("n_rows"))
    return genre_band_sums(rows.hint("merge"), terms)


def title_word_updates(songs: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """(word, n) occurrences of cleaned title words."""
    words = title_word_rows(songs, "title", stop_words)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def artist_row_updates(songs: DataFrame) -> DataFrame:
    """(artist_id, artist_name, n) song rows per exact pair."""
    return songs.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("n"))


def artist_latest_updates(songs: DataFrame) -> DataFrame:
    """(artist_id, latest) where latest is the artist's newest song row.

    Newest means latest landing time, then greatest file name, then greatest
    line number; taking the maximum of that ordered struct is associative,
    so any batching of the files gives the same result.
    """
    latest = F.max(F.struct("landed_at", "file_name", "line_no", "artist_name",
                            "artist_familiarity", "artist_hotness")).alias("latest")
    return songs.where(F.col("artist_id") != "").groupBy("artist_id").agg(latest)


def artist_rows(latest: DataFrame) -> DataFrame:
    """The artist table made from each artist's newest song row."""
    return latest.select(
        "artist_id", "latest.artist_name", "latest.artist_familiarity",
        "latest.artist_hotness", F.col("latest.landed_at").alias("last_landed_at"))


CATALOG_COUNTS = ("n_artists", "n_songs", "n_albums")

SNAPSHOT_FOLDER = "_snapshots"

# Batches between snapshots of the full current state.
SNAPSHOT_EVERY = 50


def _child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hadoop_path)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)]


def _latest_batch(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that the newest batch wrote under ``path``, or None."""
    ids = [int(name.split("=", 1)[1]) for name in _child_folders(spark, path, "batch_id=")]
    return spark.read.parquet(os.path.join(path, f"batch_id={max(ids)}")) if ids else None


def latest_snapshot(spark: SparkSession, out_dir: str, upto: int | None = None) -> int | None:
    """The highest batch id with a complete snapshot (at most ``upto``), or None."""
    ids = []
    for name in _child_folders(spark, os.path.join(out_dir, SNAPSHOT_FOLDER), "upto="):
        batch = int(name.split("=", 1)[1])
        done = os.path.join(out_dir, SNAPSHOT_FOLDER, name, "_SUCCESS")
        jvm = spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(done)
        if marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
            if upto is None or batch <= upto:
                ids.append(batch)
    return max(ids) if ids else None


def read_current(spark: SparkSession, out_dir: str, keys: list[str],
                 upto: int | None = None, schema=None) -> DataFrame:
    """The current value of every key: its row from the most recent batch.

    Reads the newest snapshot plus the update batches written after it, so
    the work stays bounded however long the stream has run.  Before any
    batch has been written the result is empty, with ``schema`` (the
    updates' schema) when given.
    """
    snapshot = latest_snapshot(spark, out_dir, upto)
    folders = _child_folders(spark, out_dir, "batch_id=")
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"no update batches under {out_dir}")
        return spark.createDataFrame([], schema)
    if snapshot is not None:  # older batches aren't even listed; any one will do for the columns
        folders = [f for f in folders if int(f.split("=", 1)[1]) > snapshot] or folders[:1]
    updates = spark.read.option("basePath", out_dir).parquet(
        *([out_dir] if snapshot is None else [os.path.join(out_dir, f) for f in folders]))
    if upto is not None:
        updates = updates.where(F.col("batch_id") <= upto)
    if snapshot is not None:
        updates = updates.where(F.col("batch_id") > snapshot)
        base = (spark.read.parquet(os.path.join(out_dir, SNAPSHOT_FOLDER, f"upto={snapshot}"))
                .withColumn("batch_id", F.lit(snapshot)))
        updates = base.unionByName(updates)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[f"v.{c}" for c in values])


def start_update_sink(updates: DataFrame, out_dir: str, checkpoint_dir: str, keys: list[str],
                      trigger: dict | None = None,
                      snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Write each micro-batch's updated rows to ``out_dir/batch_id=<n>``.

    Every ``snapshot_every`` batches the full current state is also written
    to ``out_dir/_snapshots/upto=<n>``.  A replayed batch rewrites only the
    folders of its own batch id.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite")
         .parquet(os.path.join(out_dir, f"batch_id={batch_id}")))
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            current = read_current(batch.sparkSession, out_dir, keys, upto=batch_id)
            (current.write.mode("overwrite")
             .parquet(os.path.join(out_dir, SNAPSHOT_FOLDER, f"upto={batch_id}")))

    with state_settings(updates.sparkSession):
        return (updates.writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint_dir)
                .trigger(**(trigger or AVAILABLE_NOW))
                .foreachBatch(write_batch)
                .start())


# Streaming jobs over a landing folder of song line files.

def _songs(spark: SparkSession, landing_dir: str, extra=()) -> DataFrame:
    return read_song_info(line_stream(spark, landing_dir), extra)


def run_updates(updates: DataFrame, out_dir: str, checkpoint_dir: str, keys: list[str],
                snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Process every landed file, wait for the stream to stop, return the current state."""
    start_update_sink(updates, out_dir, checkpoint_dir, keys,
                      snapshot_every=snapshot_every).awaitTermination()
    return read_current(updates.sparkSession, out_dir, keys, schema=updates.schema)


def streaming_catalog_counts(spark: SparkSession, landing_dir: str, out_dir: str,
                             checkpoint_dir: str) -> DataFrame:
    """Catalog distinct counts, updated per landed file; returns the current row.

    After each file the three totals are written to ``out_dir/batch_id=<n>``: those
    of the batch before plus the values that this one saw for the first time.
    """
    def write_totals(batch: DataFrame, batch_id: int) -> None:
        is_new = F.col("first_seen") == F.col("last_seen")
        totals = batch.agg(*[F.count_if(is_new & (F.col("count_name") == c)).alias(c)
                             for c in CATALOG_COUNTS])
        if batch_id > 0:
            before = batch.sparkSession.read.parquet(
                os.path.join(out_dir, f"batch_id={batch_id - 1}"))
            totals = totals.unionByName(before).agg(*[F.sum(c).alias(c) for c in CATALOG_COUNTS])
        totals.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    with state_settings(spark):
        query = (catalog_value_updates(_songs(spark, landing_dir)).writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint_dir).trigger(**AVAILABLE_NOW)
                 .foreachBatch(write_totals).start())
    query.awaitTermination()
    current = _latest_batch(spark, out_dir)
    if current is None:
        return spark.range(1).select(*[F.lit(0).cast("long").alias(c) for c in CATALOG_COUNTS])
    return current


def streaming_key_counts(spark: SparkSession, landing_dir: str, out_dir: str,
                         checkpoint_dir: str, threshold: float = KEY_CONFIDENCE_THRESHOLD,
                         snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Rows per confidently detected key, updated per landed file."""
    keys = ["song_key"]
    current = run_updates(key_count_updates(_songs(spark, landing_dir), threshold), out_dir,
                          checkpoint_dir, keys, snapshot_every)
    return current.select(
        "song_key", F.col("n").cast("long").alias("n"))


def streaming_genre_hotness(spark: SparkSession, landing_dir: str, terms: DataFrame,
                            out_dir: str, checkpoint_dir: str,
                            snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Mean artist hotness and pair count per term, updated per landed file.

    After each file the new sums of the terms that it touched are written, as with the
    other aggregates; a term's mean is made from its current ones.  ``terms`` is read
    once, when the stream starts.
    """
    tags = materialize(terms.select("artist_id", "term"), "stream-terms")
    current = run_updates(genre_sum_updates(_songs(spark, landing_dir), tags), out_dir, checkpoint_dir,
                          ["term", "band"], snapshot_every)
    return genre_means(current)


def streaming_title_word_counts(spark: SparkSession, landing_dir: str, out_dir: str,
                                checkpoint_dir: str,
                                snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Title word occurrences, updated per landed file."""
    keys = ["word"]
    current = run_updates(title_word_updates(_songs(spark, landing_dir)), out_dir,
                          checkpoint_dir, keys, snapshot_every)
    return current.select(
        "word", F.col("n").cast("long").alias("n"))


def streaming_artist_row_counts(spark: SparkSession, landing_dir: str, out_dir: str,
                                checkpoint_dir: str,
                                snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Song rows per (artist id, artist name), updated per landed file."""
    keys = ["artist_id", "artist_name"]
    current = run_updates(artist_row_updates(_songs(spark, landing_dir)), out_dir,
                          checkpoint_dir, keys, snapshot_every)
    return current.select(
        "artist_id", "artist_name", F.col("n").cast("long").alias("n"))


def artist_upsert(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Artist table merged file by file: new ids inserted, known ids updated."""
    keys = ["artist_id"]
    current = run_updates(artist_latest_updates(_songs(spark, landing_dir, ("landed_at",))),
                          out_dir, checkpoint_dir, keys, snapshot_every)
    return artist_rows(current)
