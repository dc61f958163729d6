import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom import Bank, cli
from tests.rows import account, customer, login, request, write_extracts


def test_job_applies_options_and_writes_output(spark, tmp_path):
    extracts_dir = write_extracts(
        tmp_path / "in",
        {"accounts": [account(n, 1, n, account_type="Business") for n in (5, 50)]},
    )
    path_args = [
        "--extracts",
        extracts_dir,
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(["freeze-risky-accounts", *path_args, "--risk-limit", "10"])
    assert pq.read_table(tmp_path / "out")["frozen"].to_pylist() == [True, False]
    assert Bank(spark, warehouse=tmp_path / "warehouse").warehouse.notes == {
        "accounts_frozen": 1
    }


def test_stream_runs_and_previews_output(spark, tmp_path, capsys):
    extracts_dir = write_extracts(
        tmp_path, {"online_banking_logins": [login(1, 4711, 0), login(2, 4711, 20)]}
    )
    cli.main(
        [
            "stream-failed-login-bursts",
            "--extracts",
            extracts_dir,
            "--gap",
            "20",
            "--least-failures",
            "2",
        ]
    )
    assert "4711" in capsys.readouterr().out


def test_ssn_key_is_required_and_read_from_file(spark, tmp_path, capsys):
    # The key and SSN are dummy test values.
    extracts_dir = write_extracts(
        tmp_path,
        {"change_requests": [request(1, "add_customer", {"cust_ssn": "000-00-0001"})]},
    )
    (tmp_path / "key").write_text("test-key\n")
    with pytest.raises(SystemExit):
        cli.main(["encrypt-ssn", "--extracts", extracts_dir])
    cli.main(
        [
            "encrypt-ssn",
            "--extracts",
            extracts_dir,
            "--ssn-key-file",
            str(tmp_path / "key"),
        ]
    )
    stdout = capsys.readouterr().out
    assert "ssn_hex" in stdout and "000-00" not in stdout and "test-key" not in stdout


def test_inserted_rows_can_be_read_back(spark, tmp_path):
    extracts_dir = write_extracts(
        tmp_path / "in", {"customers": [customer(1)], "accounts": [account(4, 1)]}
    )
    path_args = ["--extracts", extracts_dir, "--warehouse", str(tmp_path / "warehouse")]
    new_accounts = {
        "customer_id": [1, 2],
        "account_type": ["savings", "Savings"],
        "account_balance": [5000, 5000],
    }
    pq.write_table(pa.table(new_accounts), tmp_path / "new.parquet")
    cli.main(
        [
            "insert-rows",
            *path_args,
            "--name",
            "accounts",
            "--paths",
            str(tmp_path / "new.parquet"),
        ]
    )
    cli.main(
        [
            "read-table",
            *path_args,
            "--name",
            "accounts",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    stored = pq.read_table(tmp_path / "out").sort_by("account_id").to_pydict()
    assert (stored["account_id"], stored["account_type"]) == (
        [4, 5],
        ["Checking", "Savings"],
    )
    with pytest.raises(ValueError, match="accounts_quarantine"):
        cli.main(["read-table", *path_args, "--name", "acounts"])


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for args in ([], *([command] for command in cli.COMMANDS)):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0
    assert "end-of-day-close" in capsys.readouterr().out
