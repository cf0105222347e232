import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from cartmill.errors import CommitConflictError
from cartmill.functions.literals import create_literal_df
from cartmill.sources.store import Store
from tests.support.plans import get_query_plan
from tests.support.results import rows_of, collect_values


def pairs(spark, *rows):
    return create_literal_df(spark, rows, "k bigint, v string")


def test_commit_publishes_changes_atomically(spark, out):
    writer = Store(spark, out)
    writer.append("a", spark.range(2))
    writer.append("b", spark.range(3))
    writer.progress["step"] = 1
    assert Store(spark, out).table_names == []
    writer.commit()
    reader = Store(spark, out)
    assert (reader.read("a").count(), reader.read("b").count()) == (2, 3)
    assert reader.progress == {"step": 1}


def test_reader_has_snapshot_isolation(spark, out):
    writer = Store(spark, out)
    writer.append("a", spark.range(2))
    writer.commit()
    reader = Store(spark, out)
    writer.replace("a", spark.range(5, 6))
    writer.commit()
    assert collect_values(reader.read("a"), "id") == [0, 1]
    assert collect_values(Store(spark, out).read("a"), "id") == [5]


def test_second_concurrent_commit_raises_conflict(spark, out):
    first_writer = Store(spark, out)
    second_writer = Store(spark, out)
    first_writer.append("a", spark.range(1))
    second_writer.append("a", spark.range(9))
    first_writer.commit()
    with pytest.raises(CommitConflictError):
        second_writer.commit()
    assert Store(spark, out).read("a").count() == 1


def test_opens_latest_version_regardless_of_commit_count(spark, out):
    writer = Store(spark, out)
    for version in range(1, 12):
        writer.commit()
        assert Store(spark, out).version == version


def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    store, expected = Store(spark, tmp_path / "a b%é"), {
        None: "start",
        1: "start",
        50: "start",
    }
    store.append("t", pairs(spark, *expected.items()))
    for step in range(5):
        updates = {None: f"v{step}", step: f"v{step}"}
        store.upsert("t", pairs(spark, *updates.items()), ["k"])
        store.delete("t", pairs(spark, (step - 2, None)).select("k"))
        expected = {k: v for k, v in (expected | updates).items() if k != step - 2}
        rows = rows_of(store.read("t"))
        assert (len(rows), dict(rows)) == (len(expected), expected)
    assert "Join" not in get_query_plan(store.read("t"))


def test_upsert_rewrites_only_files_with_matching_keys(spark, out):
    store = Store(spark, out)
    store.append(
        "t", spark.range(0, 40, numPartitions=4).selectExpr("id AS k", "'old' AS v")
    )
    input_files_before = set(store.read("t").inputFiles())
    paths_before = set(Path(out).rglob("*"))
    store.upsert("t", pairs(spark), ["k"])
    assert set(Path(out).rglob("*")) == paths_before
    store.upsert("t", pairs(spark, (7, "new")), ["k"])
    assert len(input_files_before & set(store.read("t").inputFiles())) == 3
    assert rows_of(store.read("t")) == [
        (k, "new" if k == 7 else "old") for k in range(40)
    ]


def test_append_rejects_schema_mismatch(spark, out):
    store = Store(spark, out)
    store.declare("t", "k bigint, v string")
    with pytest.raises(ValueError, match="has the columns"):
        store.append("t", spark.range(1))


def test_copied_store_reads_its_own_files(spark, out, tmp_path):
    store = Store(spark, out)
    store.append("a", spark.range(2))
    store.commit()
    copy_dir = shutil.copytree(out, tmp_path / "copy")
    files = Store(spark, copy_dir).read("a").inputFiles()
    assert files and all(
        Path(urlparse(file).path).is_relative_to(copy_dir) for file in files
    )
