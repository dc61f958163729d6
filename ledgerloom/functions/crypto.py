"""Encryption of social security numbers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aes_decrypt, aes_encrypt, col, lit

KEY_BYTES = 16


def _key_column(df: DataFrame, key: str) -> Column:
    """Return the key as a scalar subquery, since a literal would leak into query plans and event logs."""
    encoded_key = key.encode()
    if not 0 < len(encoded_key) <= KEY_BYTES:
        raise ValueError(f"The key must have 1 to {KEY_BYTES} bytes.")
    return df.sparkSession.createDataFrame(
        pa.table({"key": [encoded_key.ljust(KEY_BYTES, b"\0")]})
    ).scalar()


def encrypt_column(
    df: DataFrame, column: str, key: str, mode: str = "ECB"
) -> DataFrame:
    """Encrypt a column with AES-128, padding ``key`` with zero bytes.

    The bank stores ECB ciphertext. It is deterministic, which duplicate customer detection
    relies on. Pass ``mode="GCM"`` for columns that are never compared.
    """
    plaintext = col(column).cast("binary")
    return df.withColumn(
        column, aes_encrypt(plaintext, _key_column(df, key), lit(mode))
    )


def decrypt_column(
    df: DataFrame, column: str, key: str, mode: str = "ECB"
) -> DataFrame:
    return df.withColumn(
        column, aes_decrypt(column, _key_column(df, key), lit(mode)).cast("string")
    )
