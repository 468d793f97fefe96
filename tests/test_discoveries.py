"""Keys, sequences, attributes and the impact of updates, each against a plain version."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from playledger.operators import attributes, keyfinder, patterns, similarity
from playledger.plans import merge
from playledger.sources import tables

from .compare import assert_same_rows
from .conftest import data_dir


def plain_keys(rows, names):
    rows, found = set(map(tuple, rows)), []
    for size in range(1, len(names) + 1):
        for columns in combinations(range(len(names)), size):
            if not any(set(key) <= set(columns) for key in found) and len({tuple(r[c] for c in columns) for r in rows}) == len(rows):
                found.append(columns)
    return sorted(",".join(names[c] for c in key) for key in found)


def test_keys_equal_trying_all_sets(spark):
    given = tables.song_records(spark, data_dir("sf0.001"))
    assert keyfinder.table_keys(given) == plain_keys(given.collect(), given.columns)
    draw = random.Random(2)
    for size in (0, 1, 6, 40):
        rows = [tuple(draw.choice([None, 1, 2, 3]) for _ in range(5)) for _ in range(size)]
        table = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
        assert keyfinder.table_keys(table) == plain_keys(rows, table.columns)


@pytest.mark.parametrize("share", [0.1, 0.3])
def test_sequences_equal_counting_all_subsequences(spark, share):
    # Made-up sessions of up to seven plays; some plays share time, position and title.
    draw, rows, sessions = random.Random(5), [], {}
    for number in range(60):
        plays = sorted((draw.randint(0, 4), draw.randint(0, 2), draw.choice("abcd")) for _ in range(draw.randint(1, 7)))
        sessions[number] = [song for _, _, song in plays]
        rows += [("NextSong", "u", number, song, ts, item, row) for row, (ts, item, song) in enumerate(plays)]
    events = spark.createDataFrame(rows + rows[:30], "page string, userId string, session_id int, song string, ts long, itemInSession int, status int")
    counts = Counter(s for titles in sessions.values() for s in {c for n in range(2, 8) for c in combinations(titles, n)})
    expected = {s: n for s, n in counts.items() if n >= share * len(sessions)}
    found = {tuple(r["titles"]): (r["sessions"], r["session_share"]) for r in patterns.frequent_title_sequences(events, share).collect()}
    assert found == {s: (n, n / len(sessions)) for s, n in expected.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_attributes_equal_an_as_of_join(spark, duck, scale):
    root = data_dir(scale)
    found = attributes.plays_with_listener_attributes(tables.songplay_history(spark, root), tables.listen_events(spark, root))
    assert_same_rows(found, duck(root).execute(attributes.STORED_PLAYS_WITH_ATTRIBUTES_SQL).fetchdf())


def test_keys_need_more_than_the_first_rows(spark, monkeypatch):
    # The first rows and single pairs show few differences; all rows must still be tried.
    monkeypatch.setattr(keyfinder, "FIRST_ROWS", 3)
    monkeypatch.setattr(keyfinder, "PAIRS", 1)
    draw = random.Random(7)
    rows = [tuple(draw.choice([None, 1, 2, 3, 4]) for _ in range(4)) for _ in range(30)]
    table = spark.createDataFrame(rows, "a int, b int, c int, d int")
    assert keyfinder.table_keys(table) == plain_keys(rows, table.columns)


def test_keys_with_equal_hashes_and_odd_numbers(spark):
    # Swapped nulls have equal hashes but differ; both zeros are equal, and so are all NaN.
    swapped = spark.createDataFrame([(None, 1, 1), (1, None, 1), (2, None, 1), (None, 2, 1), (None, 2, 1)], "a int, b int, c int")
    assert keyfinder.table_keys(swapped) == ["a,b"]
    rows = [(0.0, 1), (-0.0, 1), (-0.0, 2), (float("nan"), 1), (float("nan"), 2)]
    assert keyfinder.table_keys(spark.createDataFrame(rows, "a double, b int")) == ["a,b"]
