"""Structured Streaming jobs over delivered files landing in a folder."""

from songlytics.streaming.aggregates import (artist_upsert, read_current, start_update_sink,
                                             streaming_artist_row_counts,
                                             streaming_catalog_counts, streaming_genre_hotness,
                                             streaming_key_counts, streaming_title_word_counts)

__all__ = [
    "artist_upsert", "read_current",
    "start_update_sink", "streaming_artist_row_counts", "streaming_catalog_counts",
    "streaming_genre_hotness", "streaming_key_counts", "streaming_title_word_counts",
]
