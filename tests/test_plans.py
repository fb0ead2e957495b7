"""Physical plan properties: built-in expressions only, pruning, top-k, eager aggregation."""

import pytest

from songlytics import jobs

BATCH_QUERIES = [
    "read_song_info_job", "read_artist_terms_job", "read_similar_artists_job",
    "read_text_lines_job", "song_line_issues_job", "artist_term_line_issues_job",
    "artist_count", "song_count", "album_count", "catalog_counts", "loudest_songs",
    "longest_songs", "fastest_songs", "top_k_songs_by_metric", "familiar_artists",
    "hottest_songs", "hottest_artists", "hottest_genres", "genre_hotness", "popular_keys",
    "key_counts", "prolific_artists", "prolific_artists_with_ties", "artist_row_counts",
    "common_title_words", "title_word_counts", "lines_containing", "readme_line_counts",
    "artist_summary", "album_summary", "genre_artist_counts", "top_songs_per_genre",
    "artist_name_variants", "repeated_song_lines", "song_id_conflicts",
    "artists_without_terms", "terms_without_songs", "song_metric_profile",
    "redelivered_song_lines", "file_arrival_counts", "similar_artist_degrees",
    "weekly_catalog_growth", "similar_artist_genre_overlap", "term_case_variants",
    "approx_catalog_counts", "approx_common_title_words", "approx_prolific_artists",
    "approx_song_metric_quantiles",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation(spark, sf0001, name):
    plan = physical(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns_and_pushes_the_header_filter(spark, sf0001):
    plan = physical(jobs.loudest_songs(spark, sf0001))
    assert "ReadSchema: struct<line_no:int,line:string>" in plan
    assert "Not(EqualTo(line_no,1))" in plan


def test_rankings_use_top_k_not_a_full_sort(spark, sf0001):
    for name in ("loudest_songs", "hottest_songs", "popular_keys", "common_title_words"):
        plan = physical(getattr(jobs, name)(spark, sf0001))
        assert "TakeOrderedAndProject" in plan, name
        assert "Sort [" not in plan, name


def _subtree_has(plan: str, node: str, marker: str) -> list[bool]:
    """For each child of the first ``node`` line, whether ``marker`` occurs above a scan."""
    lines = plan.splitlines()
    start = next(i for i, line in enumerate(lines) if node in line)
    depth = len(lines[start]) - len(lines[start].lstrip(" :+-"))
    children, current = [], None
    for line in lines[start + 1:]:
        d = len(line) - len(line.lstrip(" :+-"))
        if d <= depth:
            break
        if d == depth + 3:
            current = [line]
            children.append(current)
        elif current is not None:
            current.append(line)
    return [any(marker in line for line in child) for child in children]


def test_genre_join_meets_aggregated_sides(spark, sf0001):
    plan = optimized(jobs.hottest_genres(spark, sf0001))
    assert _subtree_has(plan, "Join Inner", "Aggregate") == [True, True], plan


def test_per_group_top_k_limits_before_the_shuffle(spark, sf0001):
    plan = physical(jobs.top_songs_per_genre(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_count_distincts_share_one_scan(spark, sf0001):
    plan = physical(jobs.catalog_counts(spark, sf0001))
    assert plan.count("FileScan") == 1 and "Expand" in plan
