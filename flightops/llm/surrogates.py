"""Replacing personal data by surrogates that read like the real thing.

Emails, phone and card numbers, IP addresses, access tokens and people's names
are found by their form.  Each gets one keyed surrogate of the same kind and
format throughout the corpus: digits for digits, letters of the same script for
letters, a first name of the same gender and script for a first name.  A name is
found by a common first name, or by what stands beside it: a title, a greeting, the
close of a letter, "my name is".  Whoever is named once in a document is also found
where it repeats the full name, the first name or the surname alone; these get the
matching part of the surrogate.  No two entities share a surrogate, and none equals
an entity of the corpus.  Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from flightops.llm.rows import document_key
from flightops.session import checkpoint_dir
from flightops.sources.tables import table_path

# First names by script and gender; a surrogate comes from the same list.
FIRST_NAMES = {
    "latin female": ["Alice", "Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Nora", "Sofia"],
    "latin male": ["Adam", "Daniel", "David", "Felix", "James", "John", "Lucas", "Martin", "Peter", "Thomas"],
    "cyrillic female": ["Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"],
    "cyrillic male": ["Александр", "Алексей", "Дмитрий", "Иван", "Михаил", "Николай", "Павел", "Сергей"],
}
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"]
# A capitalised word of a name: Lopez, O'Brien, McDonald, Lopez-Garcia.
WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)*"
FORMS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "address": r"(?:\d{1,3}\.){3}\d{1,3}",
    "token": r"[0-9a-fA-F]{32,64}",
    "card": r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}",
    "phone": r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}"
             r"|\d{3}[ .-]\d{3}[ .-]\d{4}|0\d{2,4}[ /-]\d{5,8}",
    "name": "(?:" + "|".join(n for names in FIRST_NAMES.values() for n in names) + ") " + WORD,
}
# Words beside a name that tell it from other capitalised words.
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Mx", "Dr", "Prof", "Professor", "Herr", "Frau", "Monsieur", "Madame",
          "Señor", "Señora", "Signor", "Signora", "господин", "госпожа"]
GREETINGS = ["Dear", "Hello", "Hi", "Hey", "Уважаемый", "Уважаемая", "Здравствуйте,"]
CLOSINGS = ["egards", "incerely", "aithfully", "ours truly", "heers", "est wishes", "уважением"]
INTRODUCTIONS = ["y name is", "ame:", "igned by", "еня зовут"]
# Whom letters greet without naming anybody.
NOBODY = ["All", "Customer", "Customers", "Colleague", "Colleagues", "Editor", "Everybody", "Everyone", "Folks",
          "Friend", "Friends", "Guest", "Guys", "Madam", "Members", "Reader", "Readers", "Santa", "Sir", "Sirs",
          "Team", "There", "World"]
_FULL = f"{WORD}(?: {WORD}){{0,2}}"
BESIDE = (r"(?=\p{Lu})(?!(?:%s)(?!\p{L}))(?:" % "|".join(NOBODY + TITLES)
          + rf"(?<=(?<!\p{{L}})(?:{'|'.join(TITLES)})\.? ){_FULL}"
          + rf"|(?<=(?<!\p{{L}})(?:{'|'.join(GREETINGS)}) ){_FULL}(?=\s*[,!:\n])"
          + rf"|(?<=(?:{'|'.join(CLOSINGS)}),?\s{{1,4}}){_FULL}(?=\s*(?:\n|\z))"
          + rf"|(?<=(?:{'|'.join(INTRODUCTIONS)}) ){_FULL})")
EDGES = r"(?<![\p{L}\d])(?:%s)(?![\p{L}\d])"
NAMED = EDGES % f"{FORMS['name']}|{BESIDE}"
ANY = "|".join([*FORMS.values(), BESIDE])
# Phone numbers are the same when their last digits are, whatever comes before.
PHONE_DIGITS = 10
# After so many collisions a name or address gets another letter.
PATIENCE = 8
# Of the numbers of up to ``SHORT_DIGITS`` digits, many may be in use.  Where that is one in
# ``CROWDED`` of a length or more, they trade places instead of being drawn.
SHORT_DIGITS = 7
CROWDED = 8


def _kind(mention: Column) -> Column:
    return F.coalesce(*[F.when(F.rlike(mention, F.lit(f"^(?:{form})$")), F.lit(kind))
                        for kind, form in FORMS.items()], F.lit("name"))


def _first(name: Column) -> Column:
    return F.substring_index(name, " ", 1)


def _last(name: Column) -> Column:
    return F.substring_index(name, " ", -1)


def _with_people(docs: DataFrame) -> DataFrame:
    """``docs`` with ``people``, the full names in ``text``, and ``pattern``, which
    matches every mention, also those that repeat a name or a part of it."""
    named = docs.withColumn("named", F.array_distinct(F.regexp_extract_all("text", F.lit(NAMED), F.lit(0))))
    people = F.filter("named", lambda n: F.contains(n, F.lit(" ")))
    again = F.array_distinct(F.concat("people", "named", F.transform("people", _last), F.transform("people", _first)))
    return (named.withColumn("people", people).withColumn("pattern", F.when(
        F.size("named") > 0, F.concat(F.lit(EDGES.split("%s")[0] + ANY + "|"), F.array_join(again, "|"),
                                      F.lit(EDGES.split("%s")[1]))).otherwise(F.lit(EDGES % ANY))).drop("named"))


def _person(mention: Column) -> Column:
    """The first full name among ``people`` that a single name is a part of."""
    def at(part) -> Column:
        return F.get("people", (F.array_position(F.transform("people", part), mention) - 1).cast("int"))
    return F.when(F.contains(mention, F.lit(" ")), mention).otherwise(F.coalesce(at(_last), at(_first), mention))


def _entity(kind: Column, mention: Column) -> Column:
    """What mentions of one entity have in common: its digits, or its letters in
    one case."""
    digits = F.regexp_replace(mention, r"\D", "")
    return (F.when(kind == "phone", F.substring(digits, -PHONE_DIGITS, PHONE_DIGITS))
            .when(kind == "card", digits).otherwise(F.lower(mention)))


def _like(text: Column, seed: Column) -> Column:
    """``text`` with every letter and digit replaced by one of its alphabet."""
    def swap(c: Column, i: Column) -> Column:
        draw = F.pmod(F.xxhash64(seed, i), F.lit(1 << 20)).cast("int")
        out = c
        for alphabet in ALPHABETS:
            out = F.when(F.instr(F.lit(alphabet), c) > 0,
                         F.substring(F.lit(alphabet), draw % len(alphabet) + 1, F.lit(1))).otherwise(out)
        return F.when(c == "", c).otherwise(out)
    return F.array_join(F.transform(F.split(text, ""), swap), "")


def _surrogate(key: str) -> Column:
    """Surrogate of the columns ``kind``, ``entity`` and ``attempt``."""
    kind, entity = F.col("kind"), F.col("entity")
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, entity, F.col("attempt")), 256)
    more = F.repeat(F.lit("a"), (F.col("attempt") / PATIENCE).cast("int"))
    first = _first(entity)
    others = F.expr("substring(entity, length(substring_index(entity, ' ', 1)) + 2)")
    lists = {group: F.lit(" ".join(names)) for group, names in FIRST_NAMES.items()}
    listed = first.isin([n for names in FIRST_NAMES.values() for n in names])
    # First names outside the lists count as female if they end in a.
    pool = F.array_remove(F.split(F.coalesce(
        *[F.when(first.isin(names), lists[group]) for group, names in FIRST_NAMES.items()],
        F.when(F.rlike(first, F.lit(r"\p{IsCyrillic}а$")), lists["cyrillic female"]),
        F.when(F.rlike(first, F.lit(r"\p{IsCyrillic}")), lists["cyrillic male"]),
        F.when(F.endswith(first, F.lit("a")), lists["latin female"]), lists["latin male"]), " "), first)
    name = F.get(pool, F.pmod(F.xxhash64(seed), F.size(pool)).cast("int"))
    octets = F.array_join(F.transform(F.split(entity, r"\."), lambda c, i: (
        F.pmod(F.xxhash64(seed, i), F.lit(223)) + 1).cast("string")), ".")
    domain = F.substring_index(entity, ".", -1)
    single = (kind == "name") & (others == "")
    drawn = _like(F.when(kind == "email", F.concat(more, F.expr(
        "substring(entity, 1, length(entity) - length(substring_index(entity, '.', -1)))")))
        .when(single, F.concat(entity, more)).when(kind == "name", F.concat(others, more)).otherwise(entity), seed)
    return (F.when(kind == "email", F.concat(drawn, domain))
            .when(kind == "address", octets)
            .when(kind == "token", F.substring(seed, F.lit(1), F.length(entity)))
            .when(single & listed & (F.col("attempt") < PATIENCE), name)
            .when((kind == "name") & ~single, F.concat(name, F.lit(" "), drawn)).otherwise(drawn))


def _traded(crowded: DataFrame, key: str) -> DataFrame:
    """``(kind, entity, surrogate)``: each of ``crowded(kind, digits, entity)`` takes the
    place of the next one of its length, in an order that depends on ``key``.  A group has
    at most as many rows as there are numbers of ``SHORT_DIGITS`` digits."""
    order = Window.partitionBy("kind", "digits").orderBy(F.sha2(F.concat_ws("\x1f", F.lit(key), "entity"), 256), "entity")
    first = F.first("entity").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return crowded.select("kind", "entity", F.coalesce(F.lead("entity").over(order), first).alias("surrogate"))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, entity, surrogate)`` for distinct ``entities(kind, entity)``.

    Entities that drew the same surrogate, or one that is an entity itself, draw
    again, all but the smallest of them, until none is left.  Only where many of the
    numbers of some length are in use do these get each other's numbers; they are still
    distinct, and nobody keeps their own.
    """
    lengths = entities.withColumn("digits", F.length("entity"))
    short = F.col("kind").isin("phone", "card") & (F.col("digits") <= SHORT_DIGITS)
    # A row for each kind and short length at most.
    crowded = F.broadcast(lengths.where(short).groupBy("kind", "digits").agg(F.count("*").alias("n"))
                          .where(F.col("n") * CROWDED >= F.pow(F.lit(10), "digits")).drop("n"))
    taken = entities.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
    drawn = (lengths.join(crowded, ["kind", "digits"], "left_anti")
             .select("kind", "entity", F.lit(0).alias("attempt")))
    while True:
        drawn = drawn.withColumn("surrogate", _surrogate(key))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("first"))
        drawn = (drawn.join(first, ["kind", "surrogate"]).join(taken, ["kind", "surrogate"], "left")
                 .withColumn("again", F.col("real").isNotNull() | (F.col("entity") != F.col("first")))
                 .select("kind", "entity", "surrogate", "again",
                         (F.col("attempt") + F.col("again").cast("int")).alias("attempt")).checkpoint())
        if drawn.where("again").isEmpty():
            return drawn.select("kind", "entity", "surrogate").unionByName(
                _traded(lengths.join(crowded, ["kind", "digits"], "left_semi"), key))


def _written_like(mention: Column, kind: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate in the mention's own format: its separators, its case, or the
    part of the name that it gives."""
    kept = F.length(F.regexp_replace(mention, r"\D", "")) - F.length(surrogate)
    filled = F.aggregate(F.split(mention, ""), F.struct(F.lit("").alias("out"), F.lit(0).alias("n")),
                         lambda a, c: F.when(F.rlike(c, F.lit(r"^\d$")), F.struct(
                             F.concat(a["out"], F.when(a["n"] < kept, c).otherwise(F.substring(
                                 surrogate, a["n"] - kept + 1, F.lit(1)))).alias("out"),
                             (a["n"] + 1).alias("n"))).otherwise(F.struct(
                                 F.concat(a["out"], c).alias("out"), a["n"].alias("n"))))["out"]
    return (F.when(kind.isin("phone", "card"), filled)
            .when((kind == "name") & (mention == entity), surrogate)
            .when((kind == "name") & (mention == _last(entity)), _last(surrogate))
            .when(kind == "name", _first(surrogate))
            .when(mention == F.upper(mention), F.upper(surrogate)).otherwise(surrogate))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Each row of ``docs`` as ``row``, its ``n_entities`` mentions, and ``new_text``
    with a surrogate for each.  The same ``key`` gives the same surrogates.  Null
    and empty texts stay as they are; rows equal in id and text are treated alike.
    """
    checkpoint_dir(docs.sparkSession)
    texts = _with_people(docs.select(document_key().alias("key"), F.col("text").cast("string").alias("text")))
    found = F.transform(F.regexp_extract_all("text", F.col("pattern"), F.lit(0)), lambda m: F.struct(
        m.alias("mention"), _person(m).alias("person")))
    mentions = (texts.select("key", F.posexplode(found).alias("place", "m")).select("key", "place", "m.*")
                .withColumn("kind", _kind(F.col("mention")))
                .withColumn("entity", F.when(F.col("kind") == "name", F.col("person")).otherwise(
                    _entity(F.col("kind"), F.col("mention")))).drop("person").checkpoint())
    surrogates = assign_surrogates(mentions.select("kind", "entity").distinct(), key)
    written = (mentions.join(surrogates, ["kind", "entity"])
               .select("key", F.struct("place", _written_like(
                   F.col("mention"), F.col("kind"), F.col("entity"), F.col("surrogate")).alias("new")).alias("m"))
               .groupBy("key").agg(F.sort_array(F.collect_set("m")).alias("found")))
    # Texts without a mention are not searched again.
    rows = _with_people(docs.select(F.struct("*").alias("row"), document_key().alias("key")).join(written, "key", "left")
                        .withColumn("text", F.when(F.col("found").isNotNull(), F.col("row.text").cast("string"))))
    between = F.split("text", F.col("pattern"))
    return rows.select("row", F.coalesce(F.size("found"), F.lit(0)).alias("n_entities"), F.when(
        F.col("found").isNull(), F.col("row.text")).otherwise(F.array_join(F.zip_with(
            between, F.col("found.new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")).alias("new_text"))


def pseudonymised_documents(spark: SparkSession, path: str, key: str = "corpus") -> DataFrame:
    """``(doc_id, n_entities, text)`` of every document under ``path``; give a
    secret ``key`` to make surrogates that others cannot recompute."""
    found = pseudonymise(spark.read.parquet(table_path(path, "documents")).select("doc_id", "text"), key)
    return found.select("row.doc_id", "n_entities", F.col("new_text").alias("text"))
