"""Readers: raw line tables, delivered files and the typed views built on them."""

from songlytics.sources.lines import (LINE_COLUMNS, LINE_SCHEMA, data_lines,
                                      read_delivered_files, read_line_table)
from songlytics.sources.songs import (SONG_COLUMNS, SONG_NUMERIC_COLUMNS, parse_song_lines,
                                      read_song_info, song_line_issues)
from songlytics.sources.terms import (artist_term_line_issues, read_artist_terms,
                                      read_similar_artists, read_text_lines)

__all__ = [
    "LINE_COLUMNS", "LINE_SCHEMA", "SONG_COLUMNS", "SONG_NUMERIC_COLUMNS",
    "artist_term_line_issues", "data_lines", "parse_song_lines", "read_artist_terms",
    "read_delivered_files", "read_line_table", "read_similar_artists", "read_song_info",
    "read_text_lines", "song_line_issues",
]
