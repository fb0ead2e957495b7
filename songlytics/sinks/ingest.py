"""Batch ingest: typed tables plus a quarantine table of the lines they reject.

Each call writes a new run in place of earlier ones (``sinks.runs``), holding
the typed rows and, beside them, the flagged lines with their reason.  The
line table is read once per output; both writes are plain Parquet writes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from songlytics.sinks.runs import replace_output
from songlytics.sources.songs import read_song_info, song_line_issues
from songlytics.sources.terms import artist_term_line_issues, read_artist_terms


def _replace_tables(out_dir: str, tables: dict[str, DataFrame]) -> str:
    def write(run: str) -> None:
        for name, table in tables.items():
            table.write.parquet(os.path.join(run, name))
    return replace_output(next(iter(tables.values())).sparkSession, out_dir, write)


def ingest_song_lines(song_lines: DataFrame, out_dir: str) -> str:
    """Write ``songs`` and ``quarantine`` tables for a song line table; returns the run folder."""
    return _replace_tables(out_dir, {"songs": read_song_info(song_lines), "quarantine": song_line_issues(song_lines)})


def ingest_artist_term_lines(term_lines: DataFrame, out_dir: str) -> str:
    """Write ``terms`` and ``quarantine`` tables for a term line table; returns the run folder."""
    return _replace_tables(out_dir, {"terms": read_artist_terms(term_lines),
                                     "quarantine": artist_term_line_issues(term_lines)})
