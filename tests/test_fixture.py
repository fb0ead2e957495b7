"""Hand-checked answers for a small catalog with every awkward case, read from files.

The rows are invented for the test.  Only the used fields are given; the
other positions of the 26-field line hold ``x``.
"""

import gzip
import os

import pytest

from songlytics.plans import catalog, genres, text
from songlytics.sources import read_artist_terms, read_delivered_files, read_song_info
from songlytics.sources.terms import read_text_lines

# song_id; title; artist_id; artist_name; album; duration; loudness; tempo; key;
# key_confidence; artist_familiarity; artist_hotness; song_hotness
ROWS = [
    "S1;Love Me (LP Version);A1;Ann;Hits;200.5;-5.5;120;7;0.9;0.75;1.0;0.5",
    "S1;Love Me (LP Version);A1;Ann;Hits;200.5;-5.5;120;7;0.9;0.75;1.0;0.5",
    "S2;Don't Stop;A1;Ann / Bo;Duets;310;-3;90;7;0.7;0.75;1.0;nan",
    "S3;Café, an Ode;A2;Cy;Hits;NA;NA;200;NA;0.8;0.5;0.5;1.0",
    'S4;"The Love;A3;Di;;45;-20;60;2.0;0.71;NA;NA;',
    ";1999;;Nobody;Lost;100;0.5;0;2;1.0;0.25;0.25;0.25",
    "S5;Rock-n-Roll love;A4;Ed;Solo;150;-9;150;2;NA;0.125;0.75;0.125",
    "S6;Stop;A5;Flo;Solo;50;-30;100;4;0.1;0.0625;0.125;0.75",
]
POSITIONS = [23, 24, 16, 17, 22, 5, 6, 7, 8, 9, 19, 20, 25]
TERMS = ["A1;rock", "A1;hip-hop", "A2;rock", "A2;jazz", "A2;jazz", "A3;jazz", "A9;polka",
         ";noise"]
HEADER = ";".join(f"h{i}" for i in range(26))


def song_line(row: str) -> str:
    fields = ["x"] * 26
    for position, value in zip(POSITIONS, row.split(";")):
        fields[position] = value
    return ";".join(fields)


def write_text(path: str, lines, compress=False):
    data = ("\n".join(lines) + "\n").encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


@pytest.fixture(scope="module")
def catalog_files(tmp_path_factory):
    root = tmp_path_factory.mktemp("catalog")
    songs_dir, terms_dir = root / "songs", root / "terms"
    songs_dir.mkdir()
    terms_dir.mkdir()
    lines = [song_line(r) for r in ROWS]
    write_text(str(songs_dir / "songs-1.csv"), [HEADER] + lines[:4])
    write_text(str(songs_dir / "songs-2.csv.gz"), [HEADER] + lines[4:], compress=True)
    write_text(str(terms_dir / "terms-1.csv"), ["artist_id;term"] + TERMS)
    return str(songs_dir), str(terms_dir)


@pytest.fixture(scope="module")
def songs(spark, catalog_files):
    return read_song_info(read_delivered_files(spark, catalog_files[0])).cache()


@pytest.fixture(scope="module")
def terms(spark, catalog_files):
    return read_artist_terms(read_delivered_files(spark, catalog_files[1])).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_every_data_line_becomes_one_row(songs):
    assert songs.count() == 8
    assert songs.where("song_id = 'S4'").select("title", "album", "song_hotness").first() == (
        '"The Love', "", 0.0)


def test_counts(songs):
    assert rows(catalog.catalog_counts(songs)) == [(5, 7, 5)]


def test_loudest_keeps_duplicates_and_defaulted_zero(songs):
    assert [(r[1], r[2]) for r in rows(catalog.loudest_songs(songs))] == [
        ("", 0.5), ("S3", 0.0), ("S2", -3.0), ("S1", -5.5), ("S1", -5.5)]


def test_longest_and_fastest(songs):
    assert [(r[1], r[2]) for r in rows(catalog.longest_songs(songs))] == [
        ("S2", 310.0), ("S1", 200.5), ("S1", 200.5), ("S5", 150.0), ("", 100.0)]
    assert [(r[1], r[2]) for r in rows(catalog.fastest_songs(songs))] == [
        ("S3", 200.0), ("S5", 150.0), ("S1", 120.0), ("S1", 120.0), ("S6", 100.0)]


def test_distinct_artist_and_song_rankings(songs):
    assert [(r[1], r[2]) for r in rows(catalog.familiar_artists(songs))] == [
        ("Ann", 0.75), ("Ann / Bo", 0.75), ("Cy", 0.5), ("Nobody", 0.25), ("Ed", 0.125)]
    assert [(r[1], r[2]) for r in rows(catalog.hottest_songs(songs))] == [
        ("S3", 1.0), ("S6", 0.75), ("S1", 0.5), ("", 0.25), ("S5", 0.125)]
    assert [(r[1], r[2]) for r in rows(catalog.hottest_artists(songs))] == [
        ("Ann", 1.0), ("Ann / Bo", 1.0), ("Ed", 0.75), ("Cy", 0.5), ("Nobody", 0.25)]


def test_genres_weigh_artists_by_song_rows(songs, terms):
    result = rows(genres.hottest_genres(songs, terms))
    assert [r[0] for r in result] == ["hip-hop", "rock", "jazz", "noise"]
    assert [round(r[1], 12) for r in result] == [1.0, 0.875, round(1 / 3, 12), 0.25]


def test_keys_exclude_a_stored_point_seven(songs):
    assert rows(catalog.popular_keys(songs)) == [(0, 2), (7, 2), (2, 1)]


def test_prolific_artists_count_rows(songs):
    assert rows(catalog.prolific_artists(songs)) == [
        ("A1", "Ann", 2), ("", "Nobody", 1), ("A1", "Ann / Bo", 1), ("A2", "Cy", 1),
        ("A3", "Di", 1)]
    with_ties = rows(catalog.prolific_artists_with_ties(songs))
    assert [r[1] for r in with_ties] == ["Ann", "Nobody", "Ann / Bo", "Cy", "Di", "Ed", "Flo"]


def test_title_words(songs):
    assert rows(catalog.common_title_words(songs)) == [
        ("love", 4), ("lp", 2), ("stop", 2), ("version", 2), ("an", 1)]


def test_lines_containing_count_lines_not_occurrences(songs):
    titles = songs.selectExpr("title AS value")
    assert rows(text.readme_line_counts(titles)) == [(1, 0)]


def test_header_only_file_gives_zero_counts_and_empty_rankings(spark, tmp_path):
    write_text(str(tmp_path / "empty.csv"), [HEADER])
    empty = read_song_info(read_delivered_files(spark, str(tmp_path)))
    assert rows(catalog.catalog_counts(empty)) == [(0, 0, 0)]
    assert rows(catalog.loudest_songs(empty)) == []


def test_short_long_and_blank_lines(spark, tmp_path):
    short = "S7;;;;;12.5"
    long_line = song_line(ROWS[0]) + ";extra;fields"
    write_text(str(tmp_path / "odd.csv"), [HEADER, short, "", " \t", long_line])
    parsed = read_song_info(read_delivered_files(spark, str(tmp_path)))
    got = rows(parsed.select("line_no", "song_id", "duration", "title"))
    assert got == [(2, "", 12.5, ""), (5, "S1", 200.5, "Love Me (LP Version)")]


def test_numbers_parse_like_the_catalog_reader(spark, tmp_path):
    # Invented field values covering every number form seen in deliveries.
    cases = [(" 1.5 ", 1.5), ("\t-2", -2.0), ("-1.0717e+01", -10.717), ("7e-1", 0.7),
             ("nan", 0.0), ("NaN", 0.0), ("inf", 0.0), ("-inf", 0.0), ("Infinity", 0.0),
             ("NA", 0.0), ("n/a", 0.0), ("", 0.0), ("-0.0", 0.0), ("1.5f", 0.0),
             ("1e39", 0.0), ("0x1p3", 0.0), (".5", 0.5), ("5.", 5.0)]
    keys = [("7", 7), (" 7", 0), ("+5", 5), ("07", 7), ("2.0", 0), ("x", 0), ("", 0),
            ("99999999999", 0), ("-3", -3)]
    lines = [HEADER]
    for i, (raw, _) in enumerate(cases):
        fields = ["x"] * 26
        fields[5], fields[23] = raw, f"F{i}"
        lines.append(";".join(fields))
    for i, (raw, _) in enumerate(keys):
        fields = ["x"] * 26
        fields[8], fields[23] = raw, f"K{i}"
        lines.append(";".join(fields))
    write_text(str(tmp_path / "numbers.csv"), lines)
    parsed = read_song_info(read_delivered_files(spark, str(tmp_path)))
    got = {r["song_id"]: r for r in parsed.collect()}
    for i, (raw, expected) in enumerate(cases):
        value = got[f"F{i}"]["duration"]
        assert value == pytest.approx(expected, rel=1e-6), raw
        assert str(value) != "-0.0", raw
    for i, (raw, expected) in enumerate(keys):
        assert got[f"K{i}"]["song_key"] == expected, raw


def test_text_reader_keeps_every_line(spark, tmp_path):
    write_text(str(tmp_path / "notes.txt"), ["first a", "", "  b and a", "ÁB"])
    lines = read_text_lines(read_delivered_files(spark, str(tmp_path)))
    assert [(r["line_no"], r["value"]) for r in lines.orderBy("line_no").collect()] == [
        (1, "first a"), (2, ""), (3, "  b and a"), (4, "ÁB")]
    assert rows(text.lines_containing(lines, ["a", "b", "zz"])) == [
        ("a", 2), ("b", 1), ("zz", 0)]


def test_line_numbers_survive_split_files(spark, tmp_path):
    lines = [f"line {i}" for i in range(1, 20001)]
    write_text(str(tmp_path / "big.txt"), lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        read = read_delivered_files(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 4
        got = read.select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["line_no"], r["line"]) for r in got) == [
        (i, f"line {i}") for i in range(1, 20001)]


def test_profile_counts_every_defaulted_value(spark, tmp_path):
    from songlytics.plans.profiles import song_metric_profile
    # Invented duration texts: two valid, four that the reader turns into 0.
    durations = ["12.5", "-0.0", "nan", "1e39", "", "7f"]
    lines = [HEADER]
    for i, raw in enumerate(durations):
        fields = ["x"] * 26
        fields[5], fields[8], fields[23] = raw, str(i), f"P{i}"
        lines.append(";".join(fields))
    write_text(str(tmp_path / "profile.csv"), lines)
    profile = {r["field"]: r for r in
               song_metric_profile(read_delivered_files(spark, str(tmp_path))).collect()}
    assert profile["duration"]["n_rows"] == 6
    assert profile["duration"]["n_defaulted"] == 4
    assert profile["duration"]["max_value"] == 12.5 and profile["duration"]["min_value"] == 0.0
    assert profile["song_key"]["n_defaulted"] == 0 and profile["song_key"]["max_value"] == 5.0
    assert profile["tempo"]["n_defaulted"] == 6


def test_delivered_files_read_like_the_line_table(spark, sf0001, tmp_path):
    import pyarrow.parquet as pq

    from songlytics import jobs
    table = pq.read_table(os.path.join(sf0001, "song_info_lines.parquet")).to_pylist()
    files = {}
    for row in sorted(table, key=lambda r: (r["file_name"], r["line_no"])):
        files.setdefault(row["file_name"], []).append(row["line"])
    for name, lines in files.items():
        write_text(str(tmp_path / (name + ".gz")), lines, compress=True)
    raw = read_song_info(read_delivered_files(spark, str(tmp_path)))
    got = sorted(tuple(r) for r in raw.selectExpr(
        "regexp_replace(file_name, '[.]gz$', '') AS file_name", "line_no", "song_id",
        "title", "duration").collect())
    expected = sorted(tuple(r) for r in jobs.songs(spark, sf0001).select(
        "file_name", "line_no", "song_id", "title", "duration").collect())
    assert got == expected
