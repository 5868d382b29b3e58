"""Passenger birth-date encryption: migration, read-back and key rotation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from flightops.functions.crypto import decrypt_or_fail, decrypt_text, encrypt_text, search_token

MIGRATED_COLUMNS = ("ticket_number", "flight_number", "price", "first_name", "last_name",
                    "reservation_id", "encrypted_dob")


def _iso(date: str) -> Column:
    return F.date_format(date, "yyyy-MM-dd")


def encrypt_birth_dates(tickets: DataFrame, key: DataFrame, search_key: DataFrame | None = None) -> DataFrame:
    """Tickets with ``birth_date`` replaced by ``encrypted_dob``: AES-256
    ciphertext of the date's ISO text (yyyy-MM-dd).  With a ``search_key``, which should
    differ from ``key``, ``dob_token`` makes equal dates findable."""
    tokens = {"dob_token": search_token(_iso("birth_date"), search_key)} if search_key is not None else {}
    return tickets.withColumns({"encrypted_dob": encrypt_text(_iso("birth_date"), key), **tokens}).select(
        *MIGRATED_COLUMNS, *tokens)


def find_by_birth_date(migrated: DataFrame, dates: DataFrame, key: DataFrame, search_key: DataFrame) -> DataFrame:
    """Passengers whose birth date is among ``dates(birth_date)``.

    Rows are found by their token, so only those are decrypted.  Repeated dates and NULLs
    change nothing; with another search key than the stored one nothing is found.
    """
    tokens = dates.select(search_token(_iso("birth_date"), search_key).alias("dob_token")).distinct()
    found = migrated.join(tokens, "dob_token", "left_semi")
    return found.select("ticket_number", "flight_number", "first_name", "last_name",
                        F.try_to_date(decrypt_text(F.col("encrypted_dob"), key), "yyyy-MM-dd").alias("decrypted_dob"))


def decrypt_birth_dates(migrated: DataFrame, key: DataFrame) -> DataFrame:
    """Passenger names and birth dates read back; NULL where the key is wrong
    or nothing was stored."""
    text = decrypt_text(F.col("encrypted_dob"), key)
    return migrated.select("first_name", "last_name",
                           F.try_to_date(text, "yyyy-MM-dd").alias("decrypted_dob"))


def rotate_birth_date_key(migrated: DataFrame, old_key: DataFrame, new_key: DataFrame) -> DataFrame:
    """Re-encrypt every birth date under ``new_key``.  Plaintext exists only
    inside the expression; a value the old key cannot decrypt fails the job."""
    plain = decrypt_or_fail(F.col("encrypted_dob"), old_key, "a birth date")
    return migrated.withColumn("encrypted_dob", encrypt_text(plain, new_key)).select(
        *MIGRATED_COLUMNS)
