from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom import Bank
from ledgerloom.sources import scratch
from ledgerloom.sources.warehouse import ConflictError
from tests.rows import account, money, values


def reopen_bank(bank):
    return Bank(bank.spark, bank.extracts, bank.warehouse.folder.path)


def set_balance(bank, txn, account_id, amount):
    account_df = bank["accounts"].filter(col("account_id") == account_id)
    txn.upsert(
        "accounts",
        account_df.withColumn("account_balance", lit(amount).cast("decimal(12,2)")),
        "account_id",
    )


def test_failed_write_leaves_no_visible_output(spark, bank_of):
    bank = bank_of(accounts=[account(1, 1, 5)])
    with pytest.raises(Exception, match="disk full"), bank.change() as txn:
        txn.record("log", spark.range(3))
        set_balance(bank, txn, 1, 0)
        txn.append(
            "other", spark.range(1).selectExpr("int(raise_error('disk full')) AS id")
        )
    assert not reopen_bank(bank).warehouse.tables
    assert values(reopen_bank(bank)["accounts"], "account_balance") == [money(5)]


def test_small_changes_do_not_rewrite_base_table_until_compaction(spark, bank_of):
    def read_balances():
        return values(reopen_bank(bank)["accounts"], "account_id", "account_balance")

    bank = bank_of(accounts=[account(n, 1, 0) for n in range(10)])
    folders = set()
    for n in range(10):
        with bank.change() as txn:
            set_balance(bank, txn, n // 2, n + 1)
        folders.update(bank.warehouse.tables["accounts"].folders)
    with bank.change() as txn:
        txn.delete("accounts", spark.range(3, 9).toDF("account_id"))
    assert len(folders) == 1 and bank["accounts_edits"].count() == 9
    assert read_balances() == [(0, 2), (1, 4), (2, 6), (9, 0)]
    with bank.change() as txn:
        txn.fold("accounts")
    assert not bank.warehouse.has_edits("accounts")
    assert read_balances() == [(0, 2), (1, 4), (2, 6), (9, 0)]


def test_reader_keeps_snapshot_and_stale_writer_raises_conflict(bank_of):
    bank = bank_of(accounts=[account(1, 1, 5)])
    stale_bank = reopen_bank(bank)
    with bank.change() as txn:
        set_balance(bank, txn, 1, 6)
    assert values(stale_bank["accounts"], "account_balance") == [5]
    with pytest.raises(ConflictError), stale_bank.change() as txn:
        set_balance(stale_bank, txn, 1, 7)
    stale_bank.warehouse.refresh()
    assert values(stale_bank["accounts"], "account_balance") == [6]


def test_latest_manifest_is_loaded_at_any_version(bank_of):
    bank = bank_of()
    for version in range(1, 12):
        with bank.change() as txn:
            txn.note(number=version)
        assert reopen_bank(bank).warehouse.notes == {"number": version}


def test_draft_resumes_only_if_base_version_is_current(bank_of):
    bank = bank_of()

    def interrupt_after_one_stage():
        with pytest.raises(KeyboardInterrupt), bank.draft("run") as draft:
            with draft.change() as txn:
                txn.note(stages=draft.warehouse.notes.get("stages", 0) + 1)
            raise KeyboardInterrupt
        return draft.warehouse.notes["stages"]

    assert [interrupt_after_one_stage(), interrupt_after_one_stage()] == [1, 2]
    assert reopen_bank(bank).warehouse.notes == {}
    with bank.change() as txn:
        txn.note(other=True)
    assert interrupt_after_one_stage() == 1


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope(spark):
        file = Path(urlparse(scratch.materialize(spark.range(1)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists() and outer_df.count() == 2


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(mock_spark)
