"""Surrogates keep kind, format, identity and distinctness.  All personal data
here is made up."""

from __future__ import annotations

import re

from flightops.llm import surrogates
from flightops.session import checkpoint_dir


def test_mentions_are_replaced_consistently(spark, documents):
    rows = [(1, "Mail ab.12@mail3.example.com or call +1 (988) 555-2485, from 152.143.123.131."),
            (2, "988 no. (988) 555-2485 and AB.12@MAIL3.EXAMPLE.COM; card 4785-3805-9239-1139!"),
            (3, "4785380592391139$$$ Maria Lopez met John Smith. Мария Иванова; Maria Lopez"),
            (4, 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"'), (5, None), (6, ""), (7, "no data, version 3.0"),
            (8, "x@y.zz"), (8, "x@y.zz")]
    found = surrogates.pseudonymise(documents(rows), "k").collect()
    assert len(found) == len(rows)
    new = {r.row.doc_id: r.new_text for r in found}
    assert [new[5], new[6], new[7]] == [None, "", "no data, version 3.0"]
    shape = lambda t: re.sub(r"\d+", "9", re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", t)))
    for i, text in rows[:2]:
        assert re.sub(r"\d", "0", shape(new[i])) == re.sub(r"\d", "0", shape(text)) or i == 2
    for secret in ("ab.12@", "555-2485", "152.143", "4785", "Lopez", "Smith", "Иванова", "24be64"):
        assert not any(secret.lower() in (t or "").lower() for t in new.values())
    phone = re.search(r"\+1 (\(\d{3}\) \d{3}-\d{4})", new[1])[1]
    assert phone in new[2]
    assert re.search(r"Mail (\S+)", new[1])[1].upper() in new[2]
    card = re.search(r"card ([\d-]+)", new[2])[1].replace("-", "")
    assert new[3].startswith(card + "$$$")
    her, him, latin, again = re.match(r"\S+ (\S+ \S+) met (\S+ \S+)\. (\S+ \S+); (\S+ \S+)", new[3]).groups()
    assert her == again and her.split()[0] in surrogates.FIRST_NAMES["latin female"]
    assert him.split()[0] in surrogates.FIRST_NAMES["latin male"]
    assert latin.split()[0] in surrogates.FIRST_NAMES["cyrillic female"]
    assert surrogates.pseudonymise(documents([]), "k").count() == 0


def test_national_phone_and_grouped_card_numbers(spark, documents):
    rows = [(1, "555-123-4567"), (2, "0171 2345678"), (3, "3782 822463 10005"), (4, "(555) 123-4567"),
            (5, "+49 171 2345678"), (6, "378282246310005"), (7, "on 2024-03-01, 120 000 of 2030")]
    new = {r.row.doc_id: r.new_text for r in surrogates.pseudonymise(documents(rows), "k").collect()}
    digits = {i: re.sub(r"\D", "", t) for i, t in new.items()}
    for i, text in rows[:6]:
        assert new[i] != text and re.sub(r"\d", "0", new[i]) == re.sub(r"\d", "0", text)
    assert digits[1] == digits[4] and digits[2][-10:] == digits[5][-10:] and digits[3] == digits[6]
    assert new[7] == rows[6][1]


def test_names_are_found_by_what_stands_beside_them(spark, documents):
    """Invented letters; the last ones name nobody."""
    secret = {1: ["Quentin", "Abernathy"], 2: ["Okonkwo"], 3: ["Wilhelmina", "Vandersloot"], 4: ["Tariq", "Haddad"],
              5: ["O'Leary", "Siobhan"], 6: ["Зубенко", "Тимофей"], 7: ["Lopez", "Maria"]}
    rows = [(1, "Dear Quentin Abernathy,\nthe plan of Mr. Abernathy is fine. Quentin knows.\nThanks"),
            (2, "Ask Dr. Okonkwo about it; Okonkwo is in."), (3, "See you.\nBest regards,\nWilhelmina Vandersloot\n"),
            (4, "Hi, my name is Tariq Haddad and I fly. Haddad's bag is lost."),
            (5, "Mrs Siobhan O'Leary left. O'Leary, Siobhan: paid."), (6, "Меня зовут Тимофей Зубенко. Зубенко летит."),
            (7, "Maria Lopez called. Then Lopez flew, and Maria paid. Lopezia is a plant."),
            (8, "Dear Customer, the Hudson River Bridge is open. Hello World! Kind regards,\nyour team"),
            (9, "Abernathy is a village."), (10, "Dear Quentin Abernathy, " + "Abernathy flew on. " * 20000)]
    found = {r.row.doc_id: r for r in surrogates.pseudonymise(documents(rows), "k").collect()}
    for i, names in secret.items():
        for name in names:
            assert not re.search(rf"\b{name}\b", found[i].new_text), (i, found[i].new_text)
    assert [found[i].new_text for i in (8, 9)] == [rows[7][1], rows[8][1]]
    first, last, again, alone = re.match(r"Dear (\S+) (\S+),\nthe plan of Mr\. (\S+) is fine\. (\S+) knows",
                                         found[1].new_text).groups()
    assert last == again and first == alone
    assert found[10].new_text == f"Dear {first} {last}, " + f"{last} flew on. " * 20000
    assert found[7].n_entities == 3 and "Lopezia" in found[7].new_text
    assert re.search(r"Mrs \S+ \w'\w+ left", found[5].new_text)


def test_surrogates_stay_distinct_in_a_small_space(spark):
    # 26 one-letter addresses at one-letter hosts crowd the space of their format.
    checkpoint_dir(spark)
    names = [(k, f"{a}@{b}.zz") for k in ["email"] for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdef"]
    rows = surrogates.assign_surrogates(spark.createDataFrame(names, "kind string, entity string"), "k").collect()
    drawn = {r.surrogate for r in rows}
    assert len(drawn) == len(rows) == len(names) and not drawn & {n for _, n in names}


def test_numbers_of_a_full_format_trade_places(spark):
    """Every one-digit number is in use, and nearly every two-digit one."""
    used = [str(i) for i in range(10)] + [f"{i:02}" for i in range(97)] + ["12345", "9876543210"]
    entities = spark.createDataFrame([(k, n) for k in ("phone", "card") for n in used], "kind string, entity string")
    rows = surrogates.assign_surrogates(entities, "k").collect()
    for kind in ("phone", "card"):
        new = {r.entity: r.surrogate for r in rows if r.kind == kind}
        assert new.keys() == {*used} and len({*new.values()}) == len(used)
        assert all(a != b and len(a) == len(b) for a, b in new.items())
        assert new["12345"] not in used
    again = surrogates.assign_surrogates(entities.repartition(3), "k").collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
