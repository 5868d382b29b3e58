"""Recognising registered people, on invented ones."""

from __future__ import annotations

from flightops.operators.linkage import link_people
from flightops.schema import SCHEMAS


def people(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["account_holders"])


def links(spark, new, known):
    return {r.new_id: r.customer_id for r in link_people(people(spark, new), people(spark, known)).collect()}


def test_changed_and_misspelt_details(spark):
    known = [(1, "Ana", "Belmonte", "ana.b@one.example", 34, 600), (2, "Ben", "Okoye", "ben@one.example", None, None),
             (3, "Kim", "Lee", "kim1@one.example", 82, 1), (4, "Kim", "Lee", "kim2@one.example", 82, 2),
             (5, "Eva", "Holm", "family@one.example", 46, 7), (6, "Max", "Holm", "family@one.example", 46, 7)]
    new = [(10, "ANA ", "belmnte", "x@new.example", 34, 600),   # one letter lost, same phone
           (11, "Belmonte", "Ana", "y@new.example", None, None),  # parts swapped, the only bearer of the name
           (12, "Ana", "Belmonte", "z@new.example", 34, 999),     # another phone number
           (13, "Kim", "Lee", "q@new.example", None, None),       # two people bear the name
           (14, "Kim", "Lee", "KIM2@new.example", None, None),    # told apart by the email
           (15, "Max", "Holm", "family@one.example", 46, 7),      # shared email and phone
           (16, "Ken", "Okoye", "ben@one.example", None, None),   # one letter replaced
           (17, "Zoe", "Unknown", "ana.b@one.example", None, None),
           (18, None, None, None, None, None), (18, None, "", "", None, None)]
    assert links(spark, new, known) == {10: 1, 11: 1, 12: None, 13: None, 14: 4, 15: 6, 16: 2, 17: None, 18: None}
    assert links(spark, new[:2], known * 2) == {10: 1, 11: 1}
    assert links(spark, new[:2], []) == {10: None, 11: None}
    assert links(spark, [], known) == {}


def test_keys_of_known_people_are_not_broadcast(spark):
    known = people(spark, [(1, "Ana", "Belmonte", "ana.b@one.example", 34, 600)])
    plan = link_people(known, known)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [exact" in plan and "BroadcastHashJoin [exact" not in plan
