"""Tests for the transactional table store, scratch folders and CSV handling."""

from __future__ import annotations

from itertools import chain, product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from orderloom.model import Table
from orderloom.sources.delimited import parse_lines, read_csv, write_csv
from orderloom.sources.folders import HadoopPath, ScratchFolder, get_shared_folder
from orderloom.sources.scans import scan
from orderloom.sources.store import ConcurrentChangeError, Store
from tests.awkward import TEXTS
from tests.support import assert_same_rows, make_df

NOTES = Table("notes").with_columns(id="bigint", text="string")
TAGS = NOTES.renamed("tags")


def notes(spark, *ids: int):
    return make_df(spark, id=ids, text=[f"a/b {n % 2}" for n in ids])


def read_ids(store: Store, table: Table = NOTES, parts=None) -> list[int]:
    return sorted(row.id for row in store.read(table, parts).collect())


def test_new_store_returns_empty_table_with_declared_schema(spark, out_dir):
    df = Store(spark, out_dir).read(NOTES)
    assert df.dtypes == [("id", "bigint"), ("text", "string")]
    assert df.isEmpty()


def test_multi_table_commit_is_atomic(spark, out_dir):
    change = Store(spark, out_dir).begin("one")
    change.append(NOTES, notes(spark, 1))
    change.append(TAGS, notes(spark, 2))
    before = Store(spark, out_dir)
    change.commit()
    after = Store(spark, out_dir)

    assert (read_ids(before), read_ids(before, TAGS), before.has("one")) == (
        [],
        [],
        False,
    )
    assert (read_ids(after), read_ids(after, TAGS), after.has("one")) == (
        [1],
        [2],
        True,
    )
    with pytest.raises(ValueError, match="already committed"):
        after.begin("one")


def test_only_one_of_two_concurrent_changes_commits(spark, out_dir):
    first, second = (
        Store(spark, out_dir).begin(change_id) for change_id in ("first", "second")
    )
    first.append(NOTES, notes(spark, 1))
    second.append(NOTES, notes(spark, 2))
    first.commit()
    with pytest.raises(ConcurrentChangeError):
        second.commit()
    assert read_ids(Store(spark, out_dir)) == [1]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, out_dir):
    store, readers = Store(spark, out_dir), []
    for version in (1, 2):
        change = store.begin(str(version))
        change.replace(NOTES, notes(spark, version))
        change.commit()
        readers.append(Store(spark, out_dir))
    assert [read_ids(reader) for reader in readers] == [[1], [2]]


def test_write_split_creates_one_partition_per_value(spark, out_dir):
    store = Store(spark, out_dir)
    change = store.begin("split")
    for value, partition_dir in change.write_split(
        NOTES, notes(spark, 1, 2, 3), "text"
    ).items():
        change.add_part(NOTES, value, partition_dir)
    change.commit()
    assert read_ids(store, parts=["a/b 1", "absent"]) == [1, 3]
    assert read_ids(store) == [1, 2, 3]


def test_scratch_folder_is_created_in_shared_folder_and_deleted_on_exit(spark):
    with ScratchFolder(spark) as scratch:
        path = Path(urlparse(scratch.path).path)
        assert scratch.path.startswith(get_shared_folder(spark)) and path.is_dir()
    assert not path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_scan_converts_empty_strings_to_null(spark, out_dir, file_format):
    make_df(spark, id=[1, 2], text=["", "007"]).write.save(out_dir, file_format)
    assert_same_rows(
        scan(spark, NOTES, out_dir, file_format=file_format), [(1, None), (2, "007")]
    )


def test_lines_are_parsed_strictly(spark):
    pair_table = Table("pair").with_columns(a="string", b="string")
    long_field = 'say "hi", ' * 5_000
    # The malformed lines are synthetic test data.
    malformed = ["x", "x,y,z", 'x"y,z', '"x"y,z', '"x,y', ' "x",y', '"x","y"\n', " "]
    expected = {
        "": ("blank", None, None),
        '"a",b': ("header", None, None),
        ',""': ("data", None, None),
        ' x ,"y,""z"""': ("data", " x ", 'y,"z"'),
        '"x\\",\\n': ("data", "x\\", "\\n"),
        '"""",","': ("data", '"', ","),
        'x,"' + long_field.replace('"', '""') + '"': ("data", "x", long_field),
        **dict.fromkeys(malformed, ("malformed", None, None)),
    }
    parsed_df = parse_lines(make_df(spark, line=expected), pair_table)
    assert_same_rows(parsed_df, [(line, *values) for line, values in expected.items()])


def test_csv_round_trip_preserves_strings(spark, out_dir):
    char_sequences = (
        product('a",\\\n\r \x00', repeat=length) for length in range(1, 5)
    )
    texts = [*filter(None, TEXTS), *map("".join, chain(*char_sequences))]
    df = make_df(spark, id=(n % 2 for n in range(len(texts) + 1)), text=[*texts, None])
    table_with_key = NOTES.with_columns(key="bigint")
    write_csv(df.selectExpr("*", "1L AS key"), out_dir, folder_by="id")
    assert_same_rows(read_csv(spark, table_with_key, out_dir).drop("key"), df)


def test_opening_store_with_many_commits_needs_few_existence_checks(
    spark, out_dir, monkeypatch
):
    store = Store(spark, out_dir)
    for version in range(1, 71):
        store.begin(str(version)).commit()
        assert Store(spark, out_dir).version == version

    checked_paths = []
    original_exists = HadoopPath.exists
    monkeypatch.setattr(
        HadoopPath,
        "exists",
        lambda path: checked_paths.append(path) or original_exists(path),
    )
    monkeypatch.delattr(HadoopPath, "names")
    assert Store(spark, out_dir).has("70") and len(checked_paths) <= 14
