import pytest
from pyspark.sql.functions import col

from ledgerloom.functions.crypto import decrypt_column, encrypt_column
from ledgerloom.functions.payloads import parse_inserts, parse_updates
from ledgerloom.functions.text import code, match_key
from ledgerloom.schema import ACCOUNT_STATUSES, TABLES
from tests.rows import money, values

ACCOUNTS = TABLES["accounts"]


def create_strings_df(spark, strings, column="text"):
    return spark.createDataFrame(list(enumerate(strings)), f"n int, {column} string")


def test_code_matching_ignores_only_case_and_surrounding_spaces(spark):
    df = create_strings_df(
        spark, [" ACCOUNT frozen ", "active", "Account  Frozen", "\tActive", "", None]
    )
    actual = values(df.withColumn("code", code("text", ACCOUNT_STATUSES)), "code")
    assert actual == ["Account Frozen", "Active", None, None, None, None]


def test_match_key_ignores_case_and_accents_but_not_spaces(spark):
    groups = [
        ["Muñoz", "MUNOZ", "muñoz"],
        ["Munoz "],
        ["ΟΔΟΣ", "οδός"],
        ["Nguyễn", "NGUYEN"],
        ["İpek", "ipek"],
        ["ミル"],
        [""],
    ]
    keys = iter(
        values(
            create_strings_df(spark, sum(groups, [])).withColumn(
                "key", match_key("text")
            ),
            "key",
        )
    )
    key_sets = [{next(keys) for _ in group} for group in groups]
    assert all(len(key_set) == 1 for key_set in key_sets) and len(
        set().union(*key_sets)
    ) == len(groups)


def test_money_parsing_accepts_only_plain_decimals_in_range(spark):
    valid_amounts = {
        "5": "5",
        "-0.5": "-0.50",
        "007.25": "7.25",
        "9999999999.99": "9999999999.99",
    }
    invalid_amounts = [
        "10000000000",
        "1.005",
        "1e3",
        " 5",
        "5 ",
        "5\\n",
        "+5",
        ".5",
        "5.",
        "1,000",
        "٥",
        "",
    ]
    df = create_strings_df(
        spark,
        [
            f'{{"account_balance": "{text}"}}'
            for text in [*valid_amounts, *invalid_amounts]
        ],
        "new_values",
    )
    actual = values(
        parse_updates(df, [ACCOUNTS["account_balance"]]), "valid", "account_balance"
    )
    assert actual == [(True, money(amount)) for amount in valid_amounts.values()] + [
        (False, None)
    ] * len(invalid_amounts)


def test_payload_must_be_single_well_formed_json_object(spark):
    # Intentionally malformed test payloads.
    malformed = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        '"x"',
        "{",
        '{"status": "Active"',
        "{} x",
        "{},{}",
        "{}{}",
        "{'status': 'Active'}",
    ]
    df = create_strings_df(
        spark, [" {} ", '{"other": [1, {"a": 2}]}', *malformed], "new_values"
    )
    assert values(parse_updates(df, [ACCOUNTS["status"]]), "valid") == [True, True] + [
        False
    ] * len(malformed)


def test_default_applies_to_omitted_value_but_not_explicit_null(spark):
    df = create_strings_df(
        spark, ["{}", '{"status": null}', '{"status": " closed"}'], "new_values"
    )
    actual = values(parse_inserts(df, [ACCOUNTS["status"]]), "valid", "status")
    assert actual == [(True, "Active"), (False, None), (True, "Closed")]


def test_encryption_matches_published_aes_test_vector(spark):
    """Check against FIPS 197, appendix C.1. The second ciphertext block is padding."""
    df = spark.createDataFrame(
        [(bytes.fromhex("00112233445566778899aabbccddeeff"),)], "clear binary"
    )
    (ciphertext,) = values(
        encrypt_column(df, "clear", bytes(range(16)).decode()), "clear"
    )
    assert (
        ciphertext.hex().startswith("69c4e0d86a7b0430d8cdb78070b4c55a")
        and len(ciphertext) == 32
    )


@pytest.mark.parametrize("mode", ["ECB", "GCM"])
def test_encryption_round_trips_without_leaking_key_in_query_plan(spark, capsys, mode):
    # The key and SSNs are dummy test values.
    key = "test-key"
    plaintexts = ["000-00-0001", " 000-00-0001", "", "é" * 40, None]
    encrypted_df = encrypt_column(
        create_strings_df(spark, plaintexts), "text", key, mode
    )
    assert (
        values(decrypt_column(encrypted_df, "text", key + "\0\0", mode), "text")
        == plaintexts
    )
    assert encrypted_df.filter(col("text").cast("string").contains("000-00")).isEmpty()
    encrypted_df.explain(extended=True)
    plan = capsys.readouterr().out.lower()
    assert key not in plan and key.encode().hex() not in plan


@pytest.mark.parametrize("key", ["", "x" * 17])
def test_encryption_rejects_invalid_key_length(spark, key):
    with pytest.raises(ValueError, match="1 to 16 bytes"):
        encrypt_column(create_strings_df(spark, ["a"]), "text", key)
