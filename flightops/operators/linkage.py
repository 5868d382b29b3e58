"""Recognising people who are registered already, despite changed or misspelt details.

A person is recognised by name, which may be misspelt by one letter or have its parts
swapped, together with the part of the email before the ``@`` or the phone number; or by
name alone if only one known person bears it and no phone number speaks against it.
Every such proof is a key that both sides compute, and known people are reduced to one
row per key before the join.  So the work is linear in the rows, and a name that half of
all people share costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from flightops.functions.keys import email_key

# What goes with a name to prove who someone is, the best first.
EMAIL, PHONE, NAME_ALONE = 1, 2, 3


def _names() -> Column:
    """Both names without case and outer spaces, in alphabetical order."""
    return F.array_join(F.array_sort(F.transform(
        F.array("first_name", "last_name"), lambda n: F.lower(F.trim(F.coalesce(n, F.lit("")))))), " ")


def _spellings(names: Column) -> Column:
    """``(exact, name)``: the names, and what is left of them without any one letter.  Two
    names that differ by one letter more, less or other share a spelling."""
    size = F.length(names)
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), lambda i: F.concat(
        F.substring(names, F.lit(1), i - 1), F.substring(names, i + 1, size)))
    return F.concat(F.array(F.struct(F.lit(True).alias("exact"), names.alias("name"))),
                    F.transform(F.array_distinct(F.array_append(shorter, names)),
                                lambda n: F.struct(F.lit(False).alias("exact"), n.alias("name"))))


def _proofs(people: DataFrame, key: str) -> DataFrame:
    """``(id, phone, exact, name, kind, value)``: every key by which a person may be known.
    A person without any name has none."""
    local = F.split(email_key("email"), "@")[0]
    phone = F.concat_ws("-", "phone_country_code", "phone_number")
    rows = people.select(F.col(key).alias("id"), _names().alias("names"), F.when(local != "", local).alias("local"),
                         F.when(F.col("phone_number").isNotNull(), phone).alias("phone"))
    proofs = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (
        (EMAIL, F.col("local")), (PHONE, F.col("phone")), (NAME_ALONE, F.lit("")))])
    return (rows.where(F.trim("names") != "")
            .select("id", "phone", F.inline(_spellings(F.col("names"))), proofs.alias("proofs"))
            .select("id", "phone", "exact", "name", F.inline("proofs")).where("value is not null"))


def link_people(new: DataFrame, known: DataFrame, key: str = "customer_id") -> DataFrame:
    """``(new_id, key)`` for every row of ``new``: the known person it is, or NULL.

    Both tables have the columns of account holders.  An exact name counts for more than
    a near one, then an email for more than a phone number, and that for more than the
    name alone; of equally good matches the smallest ``key`` is taken.
    """
    alone = F.col("kind") == NAME_ALONE
    persons = (_proofs(known, key).groupBy("exact", "name", "kind", "value")
               .agg(F.min("id").alias("known_id"), F.max("id").alias("other_id"), F.min("phone").alias("known_phone"))
               .where(~alone | (F.col("known_id") == F.col("other_id"))))
    fits = ~alone | F.coalesce(F.col("phone") == F.col("known_phone"), F.lit(True))
    # Every person has dozens of keys, which Spark's estimate from the size of the table does
    # not count: without the hint it would gather them all in one place to broadcast them.
    best = (_proofs(new, key).join(persons.hint("merge"), ["exact", "name", "kind", "value"]).where(fits)
            .groupBy(F.col("id").alias("new_id"))
            .agg(F.min(F.struct((~F.col("exact")).alias("near"), "kind", "known_id")).alias("best")))
    return (new.select(F.col(key).alias("new_id")).join(best, "new_id", "left")
            .select("new_id", F.col("best.known_id").alias(key)))
