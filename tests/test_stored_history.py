"""Merging a raw table's small files, and the stored periods of repository names."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventlens.operators import names
from eventlens.operators.staging import stage_events
from eventlens.plans.dated import DatedRawTable
from eventlens.schema import RAW_TABLE
from eventlens.session import configure, new_work_dir
from eventlens.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck_rows, spark_rows


def as_text(raw):
    return Counter(row[0] for row in raw.select(F.to_json(F.struct(*RAW_TABLE.fieldNames()))).collect())


def test_merging_keeps_every_row_and_settles(spark):
    configure(spark)
    raw = read_table(spark, data_dir("odd"), "events_raw")
    raw = raw.where("created_at is null or created_at < '2026-09-06'").checkpoint()
    table = DatedRawTable(f"{new_work_dir(spark, 'dated')}/raw")
    parts = [raw.where(F.pmod(F.xxhash64("id"), F.lit(10)) == n) for n in range(10)]
    table.add(spark, parts[:7])
    target = 40_000
    assert table.merge_small_files(spark, target)
    assert table.merge_small_files(spark, target) == []
    # Later rows join the merged ones, and are merged in their turn.
    table.add(spark, parts[7:])
    assert as_text(table.read(spark)) == as_text(raw)
    assert table.merge_small_files(spark, target)
    assert as_text(table.read(spark)) == as_text(raw)
    counts = table.partitions(spark).collect()
    assert all(row["files"] <= 1 + 2 * row["bytes"] / target for row in counts)
    assert max(row["files"] for row in counts) > 1
    merged = table._current(spark).where("merged = 1").select("type", "_metadata.file_path", "_metadata.row_index")
    files = defaultdict(list)
    for kind, path, _ in sorted(merged.collect(), key=lambda row: (row[1], row[2])):
        files[path].append((kind is not None, kind or ""))
    assert all(kinds == sorted(kinds) for kinds in files.values())


def test_a_merge_that_fails_changes_nothing(spark):
    configure(spark)
    raw = read_table(spark, data_dir("sf0.001"), "events_raw")
    root = f"{new_work_dir(spark, 'dated')}/raw"
    table = DatedRawTable(root)
    table.add(spark, [raw.where("id < '5'"), raw.where("id >= '5' or id is null")])
    expected = as_text(raw)
    # What a merge leaves that stopped before its write was marked as finished.
    left = raw.limit(50).withColumn("event_date", F.to_date("created_at"))
    left.write.partitionBy("event_date").parquet(f"{root}/write=3/merged=1")
    assert as_text(table.read(spark)) == expected
    table.merge_small_files(spark)
    assert as_text(table.read(spark)) == expected


def test_an_empty_table_has_no_partitions(spark):
    table = DatedRawTable(f"{new_work_dir(spark, 'dated')}/raw")
    table.add(spark, [spark.createDataFrame([], RAW_TABLE)])
    assert table.merge_small_files(spark) == []
    assert table.partitions(spark).collect() == []


def walked(rows):
    """Name periods by walking over each repository's names in order of time."""
    at = defaultdict(dict)
    for repo, when, name in rows:
        if repo is not None and name is not None:
            at[repo][when] = min(name, at[repo].get(when, name))
    periods = []
    for repo, seen in at.items():
        own = []
        for when in sorted(seen):
            if not own or own[-1][1] != seen[when]:
                own.append((when, seen[when]))
        ends = [when for when, _ in own[1:]] + [None]
        periods += [(repo, start, end, name) for (start, name), end in zip(own, ends)]
    return periods


START = datetime(2026, 5, 1, 23, 30)


def names_at(spark, rows):
    schema = "repo_id bigint, created_at timestamp, repo_name string"
    aware = [(repo, (START + timedelta(minutes=m)).astimezone(), name) for repo, m, name in rows]
    return spark.createDataFrame(aware, schema)


def test_updated_periods_equal_those_built_anew(spark):
    # Made-up renames: back to an old name, two names at once, a late event that splits a period,
    # a removed first event, and a repository that nothing touches.
    kept = [(1, 0, "a/x"), (1, 50, "a/y"), (1, 50, "a/z"), (1, 200, "a/x"), (2, 5, "B"), (2, 90, "b")]
    kept += [(3, 10, "c"), (3, 20, "c"), (None, 1, "d"), (4, 1, None), (5, 70, "e"), (5, 71, "e")]
    removed = [(5, 3, "old"), (3, 15, "gone")]
    added = [(1, 120, "a/w"), (1, 300, "a/x"), (6, 0, "new"), (3, 12, "c")]
    before, after = names_at(spark, kept + removed), names_at(spark, kept + kept + added)
    periods = names.name_periods(before)
    since = names.earliest_changes(names_at(spark, removed + added))
    updated = names.updated_periods(periods, after, since)
    expected = walked([tuple(row) for row in after.collect()])
    assert sorted(map(tuple, updated.collect()), key=repr) == sorted(expected, key=repr)
    asked = names_at(spark, [(1, 60, ""), (1, 250, ""), (6, -1, "")]).drop("repo_name")
    found = names.with_name_at(asked, "created_at", updated).orderBy("created_at")
    assert [row["name_then"] for row in found.collect()] == [None, "a/y", "a/x"]


def test_no_change_leaves_the_periods(spark):
    rows = names_at(spark, [(1, 0, "a"), (1, 9, "b")])
    periods = names.name_periods(rows)
    since = names.earliest_changes(rows.limit(0))
    assert sorted(names.updated_periods(periods, rows, since).collect()) == sorted(periods.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods_equal_the_sql(spark, duck_factory, scale):
    configure(spark)
    found = names.name_periods(stage_events(read_table(spark, data_dir(scale), "events_raw")))
    assert_same_rows(spark_rows(found), duck_rows(duck_factory(data_dir(scale)), names.NAME_PERIODS_SQL))
