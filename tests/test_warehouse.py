from pathlib import Path
from unittest import mock

import pytest

from coachyard.operators.literals import create_literal_df
from coachyard.operators.mutations import REMOVED
from coachyard.scratch import materialize, new_scratch_path
from coachyard.sources import warehouse as storage
from coachyard.sources.warehouse import Append, Replace, Upsert, Warehouse
from tests.support import to_multiset, stopping_before_commit, to_tuples


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, "id int, value string", rows)


@pytest.fixture
def stored(spark, output):
    return lambda name: dict(to_tuples(Warehouse(spark, output).read(name)))


def test_readers_have_snapshot_isolation(spark, output, pairs, stored):
    warehouse = Warehouse(spark, output)
    snapshot_df = warehouse.store("t", pairs((1, "old")))
    warehouse.store("t", pairs((2, "new")))
    assert (to_tuples(snapshot_df), stored("t")) == ([(1, "old")], {2: "new"})


def test_interrupted_commit_publishes_no_tables(spark, output, pairs, stored):
    Warehouse(spark, output).store("a", pairs((1, "old")))
    writes = {"a": Append(pairs((2, "new"))), "b": Replace(pairs())}
    with stopping_before_commit():
        Warehouse(spark, output).commit(writes, marks={"feed": 1})
    reopened = Warehouse(spark, output)
    assert (stored("a"), "b" in reopened, reopened.marks) == ({1: "old"}, False, {})

    reopened.commit(writes)
    assert (
        to_multiset(reopened.read("a")) == {(1, "old"): 1, (2, "new"): 1}
        and stored("b") == {}
    )


def test_stale_writer_is_rejected(spark, output, pairs, stored):
    first_writer = Warehouse(spark, output)
    stale_writer = Warehouse(spark, output)
    first_writer.store("t", pairs((1, "first")))
    with pytest.raises(FileExistsError):
        stale_writer.store("t", pairs((1, "second")))
    assert stored("t") == {1: "first"}


@pytest.mark.parametrize("max_folders", [2, storage.MAX_FOLDERS])
def test_upserts_deletes_and_appends_apply_in_order(
    spark, output, pairs, monkeypatch, max_folders
):
    monkeypatch.setattr(storage, "MAX_FOLDERS", max_folders)
    warehouse = Warehouse(spark, output)

    def upsert(*rows):
        changes_df = pairs(*rows).selectExpr("*", f"value <=> 'gone' AS {REMOVED}")
        warehouse.commit({"t": Upsert(changes_df, ["id"])})

    upsert((1, "a"), (2, "a"), (3, "a"), (None, "a"), (9, "gone"))
    upsert((1, "b"), (2, "gone"), (3, "gone"), (None, "b"))
    upsert((1, None), (2, "c"))
    assert to_multiset(warehouse.read("t")) == {
        (1, None): 1,
        (2, "c"): 1,
        (None, "b"): 1,
    }
    assert (
        len({Path(file).parent for file in warehouse.read("t").inputFiles()})
        <= max_folders
    )
    warehouse.commit({"t": Append(pairs((3, "d")))})
    assert to_multiset(warehouse.read("t")) == {
        (1, None): 1,
        (2, "c"): 1,
        (None, "b"): 1,
        (3, "d"): 1,
    }


def test_replace_where_overwrites_only_matching_partition(spark, output, pairs, stored):
    warehouse = Warehouse(spark, output)
    warehouse.commit(
        {"t": Replace(pairs((1, "x"), (2, "y"), (3, None)), partition_by=["value"])}
    )
    warehouse.commit({"t": Replace(pairs((4, "x"), (5, "y")), where="value = 'x'")})
    assert stored("t") == {2: "y", 3: None, 4: "x"}


def test_upsert_allows_multiple_rows_per_key(spark, output, pairs):
    warehouse = Warehouse(spark, output)
    for rows in ([(1, "a"), (2, "a")], [(1, "b"), (1, "b"), (1, "c")], [(2, "d")]):
        warehouse.commit({"t": Upsert(pairs(*rows), ["id"])})
    assert to_multiset(warehouse.read("t")) == {(1, "b"): 2, (1, "c"): 1, (2, "d"): 1}


def test_multi_step_transaction_is_atomic(spark, output, pairs, stored):
    warehouse = Warehouse(spark, output)
    warehouse.store("t", pairs((1, "first")))
    warehouse.store("t", pairs((2, "second")))

    def run_transaction():
        with warehouse.as_one_commit():
            warehouse.revert(["t"], version=1)
            warehouse.commit(
                {"t": Append(warehouse.read("t").selectExpr("-id AS id", "value"))}
            )
            assert stored("t") == {2: "second"}

    with stopping_before_commit():
        run_transaction()
    assert to_tuples(warehouse.read("t")) == [(2, "second")]
    run_transaction()
    assert (stored("t"), warehouse.version) == ({1: "first", -1: "first"}, 3)


def test_hidden_columns_are_opt_in_on_read_and_optional_on_write(
    spark, output, pairs, stored
):
    warehouse = Warehouse(spark, output)
    hidden_column_df = pairs((2, "b")).selectExpr("*", "7 AS _mark")
    for df in (pairs((1, "a")), hidden_column_df, pairs((3, "c"))):
        warehouse.commit({"t": Append(df)})
    assert stored("t") == {1: "a", 2: "b", 3: "c"}
    assert dict(to_tuples(warehouse.read("t", hidden=True).drop("value"))) == {
        1: None,
        2: 7,
        3: None,
    }


def test_append_rejects_schema_mismatch(spark, output, pairs):
    warehouse = Warehouse(spark, output)
    warehouse.store("t", pairs())
    with pytest.raises(ValueError, match="stored as"):
        warehouse.commit({"t": Append(pairs().drop("value"))})


def test_materialize_writes_to_checkpoint_dir(spark, pairs):
    new_scratch_path(spark, "step")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(pairs((1, "a"))).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "step")
