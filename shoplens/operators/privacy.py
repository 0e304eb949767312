"""Protecting account data: salted digests that still join, and reversible encryption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMN = "_encryption_key"
CONTACT_COLUMNS = ["email", "full_name", "phone"]

# Salted digests of the account table with salt 'shop-salt-1' (DuckDB, over shop_users).
PSEUDONYMIZE_USERS_SQL = """
SELECT sha256('shop-salt-1:' || CAST(user_id AS VARCHAR)) AS user_key,
       sha256('shop-salt-1:' || email) AS email_key, sha256('shop-salt-1:' || full_name) AS name_key,
       sha256('shop-salt-1:' || phone) AS phone_key, city, birth_year, signup_ts, marketing_opt_in
FROM shop_users
"""


def salted_digest(value: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of ``salt + ':' + value``; NULL stays NULL."""
    return F.sha2(F.concat(F.lit(f"{salt}:"), value.cast("string")), 256)


def pseudonymize_users(users: DataFrame, salt: str) -> DataFrame:
    """Accounts with the id and contact columns replaced by salted digests."""
    return users.select(
        salted_digest(F.col("user_id"), salt).alias("user_key"),
        salted_digest(F.col("email"), salt).alias("email_key"),
        salted_digest(F.col("full_name"), salt).alias("name_key"),
        salted_digest(F.col("phone"), salt).alias("phone_key"),
        "city", "birth_year", "signup_ts", "marketing_opt_in",
    )


def pseudonymize_lines(order_lines: DataFrame, salt: str) -> DataFrame:
    """Purchase lines with ``user_id`` replaced by the same digest as the accounts' ``user_key``."""
    cols = [salted_digest(F.col("user_id"), salt).alias("user_id") if c == "user_id" else F.col(c)
            for c in order_lines.columns]
    return order_lines.select(*cols)


def _with_key(df: DataFrame, key: bytes) -> DataFrame:
    """Add the key as a column of a one-row table: as a constant, query plans and event logs would show it."""
    return df.crossJoin(F.broadcast(df.sparkSession.createDataFrame([(bytearray(key),)], f"{KEY_COLUMN} binary")))


def encrypt_columns(df: DataFrame, columns: dict[str, str], key: bytes) -> DataFrame:
    """AES-256-GCM encrypt text columns ``{source: target}`` with the caller's 32-byte key.

    Each value gets a fresh random 12-byte nonce; the output is nonce,
    ciphertext, then the 16-byte tag. NULL stays NULL.
    """
    if len(key) != 32:
        raise ValueError("AES-256 needs a 32-byte key")
    k = F.col(KEY_COLUMN)
    enc = {t: F.aes_encrypt(F.encode(F.col(s), "UTF-8"), k, F.lit("GCM")) for s, t in columns.items()}
    keep = [c for c in df.columns if c not in columns]
    return _with_key(df, key).select(*keep, *[v.alias(t) for t, v in enc.items()])


def decrypt_columns(df: DataFrame, columns: dict[str, str], key: bytes) -> DataFrame:
    """Inverse of :func:`encrypt_columns`: ``{encrypted: restored}`` text columns.

    A wrong key or a changed byte fails GCM authentication and the job fails.
    """
    k = F.col(KEY_COLUMN)
    dec = {t: F.decode(F.aes_decrypt(F.col(s), k, F.lit("GCM")), "UTF-8") for s, t in columns.items()}
    keep = [c for c in df.columns if c not in columns]
    return _with_key(df, key).select(*keep, *[v.alias(t) for t, v in dec.items()])


def encrypt_user_contacts(users: DataFrame, key: bytes) -> DataFrame:
    """``(user_id, email_enc, name_enc, phone_enc)`` encrypted with AES-256-GCM."""
    return encrypt_columns(
        users.select("user_id", *CONTACT_COLUMNS),
        {"email": "email_enc", "full_name": "name_enc", "phone": "phone_enc"},
        key,
    )


def decrypt_user_contacts(encrypted: DataFrame, key: bytes) -> DataFrame:
    """Restore ``email``, ``full_name`` and ``phone`` from :func:`encrypt_user_contacts`."""
    return decrypt_columns(
        encrypted, {"email_enc": "email", "name_enc": "full_name", "phone_enc": "phone"}, key
    )
