"""AES-256 encryption of birth dates with keys kept out of plans and logs.

A key is never a literal: it is read from a key file as a one-row DataFrame
and enters the expression as a scalar subquery, so plans show the key file's
scan, not the key.  AES in GCM mode draws a fresh initialisation vector per
value, so equal dates give different ciphertexts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

KEY_BYTES = 32
MODE = "GCM"


def read_key(spark: SparkSession, path: str) -> DataFrame:
    """One-row DataFrame ``(key binary)`` with the bytes of the key file."""
    return spark.read.format("binaryFile").load(path).select(F.col("content").alias("key"))


def key_column(key: DataFrame) -> Column:
    """The key as a scalar subquery; the subquery fails unless it has one row."""
    checked = key.select(
        F.when(F.length("key") == KEY_BYTES, F.col("key"))
        .otherwise(F.raise_error(F.lit(f"an AES-256 key has {KEY_BYTES} bytes")).cast("binary"))
        .alias("key"))
    return checked.scalar()


def encrypt_text(text: Column, key: DataFrame) -> Column:
    """AES-256-GCM ciphertext of UTF-8 text; NULL stays NULL."""
    return F.aes_encrypt(F.encode(text, "UTF-8"), key_column(key), F.lit(MODE))


def decrypt_text(cipher: Column, key: DataFrame) -> Column:
    """Text back from ciphertext; NULL with a wrong key or for NULL input."""
    return F.decode(F.try_aes_decrypt(cipher, key_column(key), F.lit(MODE)), "UTF-8")


def decrypt_or_fail(cipher: Column, key: DataFrame, what: str = "value") -> Column:
    """Text back from ciphertext; a value the key cannot decrypt fails the job."""
    plain = F.try_aes_decrypt(cipher, key_column(key), F.lit(MODE))
    return (F.when(cipher.isNull(), F.lit(None).cast("string"))
            .when(plain.isNull(), F.raise_error(F.lit(f"cannot decrypt {what}")).cast("string"))
            .otherwise(F.decode(plain, "UTF-8")))


def search_token(text: Column, key: DataFrame) -> Column:
    """A keyed hash of UTF-8 text, equal for equal texts, by which encrypted values can be
    looked up.  Nobody without ``key`` can compute it, not even from a short list of
    possible texts; how often each value occurs does show.  Hashing twice keeps a hash
    from being extended to longer texts."""
    secret = key_column(key)
    return F.sha2(F.concat(secret, F.encode(F.sha2(F.concat(secret, F.encode(text, "UTF-8")), 256), "UTF-8")), 256)
