"""The catalog report: every catalog question answered from one parse.

The song and term files are parsed once into compact Parquet tables in the
session's scratch folder; every question then reads only the columns it needs from
them.  That replaces a cached RDD of parsed objects: it survives executor
loss, cuts the lineage back to the raw lines, and scales with disk rather than
memory.  Each question is written to ``question=<n>`` under the run folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.plans import catalog, genres
from songlytics.session import scratch_path
from songlytics.sinks.runs import replace_output
from songlytics.sinks.text import count_lines, ranking_lines
from songlytics.sources.lines import read_delivered_files
from songlytics.sources.songs import read_song_info
from songlytics.sources.terms import read_artist_terms

# Question number -> (title, function of (songs, terms) giving the ranking).
RANKING_QUESTIONS = {
    2: ("loudest songs", lambda s, t: catalog.loudest_songs(s)),
    3: ("longest songs", lambda s, t: catalog.longest_songs(s)),
    4: ("fastest songs", lambda s, t: catalog.fastest_songs(s)),
    5: ("familiar artists", lambda s, t: catalog.familiar_artists(s)),
    6: ("hottest songs", lambda s, t: catalog.hottest_songs(s)),
    7: ("hottest artists", lambda s, t: catalog.hottest_artists(s)),
    8: ("hottest genres", lambda s, t: genres.hottest_genres(s, t)),
    9: ("popular keys", lambda s, t: catalog.popular_keys(s)),
    10: ("prolific artists", lambda s, t: catalog.prolific_artists(s)),
    11: ("common title words", lambda s, t: catalog.common_title_words(s)),
}


def catalog_report(song_lines: DataFrame, term_lines: DataFrame, out_dir: str) -> DataFrame:
    """Answer the eleven catalog questions and write one output per question.

    All eleven outputs are written by one job, each question's lines by one
    task into its own ``question=<n>`` folder, in place of an earlier report.  Returns every written line as
    (question, line_no, line), read back from the new run folder under
    ``out_dir``.
    """
    spark = song_lines.sparkSession
    parsed = scratch_path(spark, "catalog-report")
    songs_path, terms_path = os.path.join(parsed, "songs"), os.path.join(parsed, "terms")
    read_song_info(song_lines).write.parquet(songs_path)
    read_artist_terms(term_lines).write.parquet(terms_path)
    songs = spark.read.parquet(songs_path)
    terms = spark.read.parquet(terms_path)

    outputs = [count_lines(catalog.catalog_counts(songs)).withColumn("question", F.lit(1))]
    for number, (_, build) in RANKING_QUESTIONS.items():
        outputs.append(ranking_lines(build(songs, terms)).withColumn("question", F.lit(number)))
    lines = outputs[0]
    for part in outputs[1:]:
        lines = lines.unionByName(part)
    lines = (lines.repartition(len(outputs), "question").sortWithinPartitions("question", "line_no")
             .select("question", "line"))
    run = replace_output(spark, out_dir, lambda path: lines.write.partitionBy("question").text(path))
    return read_report(spark, run)


def read_report(spark: SparkSession, run: str) -> DataFrame:
    """(question, line_no, line) of every question written in a run folder."""
    lines = read_delivered_files(spark, run, with_path=True)
    question = F.regexp_extract("file_path", r"question=([0-9]+)", 1).cast("int")
    return lines.select(question.alias("question"), "line_no", "line")
