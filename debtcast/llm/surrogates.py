"""Replacing personal data by surrogates of the same kind and format, in DataFrame operations only.

Every distinct entity gets a surrogate from a keyed digest of the entity, so equal
entities stay equal in all documents and cannot be recognised without the key. The
surrogate keeps the entity's kind: separators, letter case and script, digit groups,
a valid card number's check digit, and a person's form of address. A person's names are
entities of their own: each has one surrogate wherever it stands, so two people of one
family still share their surname, and a first name gets one of its gender. Surrogates are
then checked against each other and against all real entities; those that clash are
drawn again until every entity has its own.

People are found by their form of address. From then on, their names are replaced in the
whole document, also where they stand alone.
"""

from __future__ import annotations

import os
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtcast.llm.storage import stored

#: Forms of address by the gender of the name that follows.
FEMALE = r"Mrs|Ms|Miss|Frau|Mme|Sra|Señora|Г-жа|Κυρία"
MALE = r"Mr|Herr|Sr|Señor|Monsieur|Г-н|Κύριος"

#: A name, without a possessive ending.
NAME = r"\p{Lu}(?:\p{L}{1,30}|(?=['’]))(?:['’-]\p{L}{2,30}){0,3}"
#: A name that stands alone.
BARE = rf"(?<![\p{{L}}\d]){NAME}(?![\p{{L}}\d])"
TITLE = rf"^(?:{FEMALE}|{MALE})\.? "

LETTER = r"[\p{L}\p{N}._%+-]"
KINDS = {
    "email": rf"(?<!{LETTER}){LETTER}{{1,80}}+@[A-Za-z0-9-]{{1,63}}(?:\.[A-Za-z0-9-]{{1,63}})*\.[A-Za-z]{{2,20}}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{32,128}|AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36})(?![0-9A-Za-z])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "card": r"(?<![\d-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?!\d)",
    "phone": r"(?<![\d\p{L}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?!\d)",
    "id_number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "person": rf"(?<!\p{{L}})(?:{FEMALE}|{MALE})\.? {NAME}(?: {NAME})?",
}
#: The card pattern's back reference counts groups from the left, so it stands first.
ORDER = ["card", "email", "ip", "secret", "iban", "id_number", "phone", "person"]
ENTITY = "|".join(KINDS[k] for k in ORDER)
INITIALS = "".join(sorted({title[0] for title in f"{FEMALE}|{MALE}".split("|")}))
#: Every text with an entity has an @ or matches this; it is much cheaper to look for.
TRACE = rf"\d{{3}}|\d\.\d|AKIA|gh[pousr]_|[0-9a-fA-F]{{32}}|[A-Z]{{2}}\d\d ?[0-9A-Z]{{4}}|(?=[{INITIALS}])(?:{FEMALE}|{MALE})[. ]"

ALPHABETS = {
    r"\d": "0123456789",
    r"[a-z]": "abcdefghijklmnopqrstuvwxyz",
    r"[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"[а-яё]": "абвгдежзиклмнопрстуфхцчшэюя",
    r"[А-ЯЁ]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    r"[α-ωά-ώ]": "αβγδεζηθικλμνξοπρστυφχψω",
    r"[Α-ΩΆ-Ώ]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    r"\p{Lu}": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
#: Syllables of made-up names and their endings by gender, per script.
SYLLABLES = {
    "latin": ("ba be do fa ga ka le lo ma mi na ne no ra re ri ro sa se ta te to va ve vi".split(), "na", "lin"),
    "cyrillic": ("ба бе до фа га ка ле ло ма ми на не но ра ре ри ро са се та те то ва ве ви".split(), "на", "лин"),
    "greek": ("βα βε δο φα γα κα λε λο μα μι να νε νο ρα ρε ρι ρο σα σε τα τε το βα βε βι".split(), "να", "λιν"),
}


def number(digest: Column, at: Column | int, below: int) -> Column:
    """A number under ``below`` from the digest at a position (positions beyond its end start over)."""
    place = F.pmod(F.lit(at) * 3, F.lit(120)) + 1
    return F.pmod(F.conv(F.substr(digest, place, F.lit(6)), 16, 10).cast("long"), F.lit(below)).cast("int")


def valid_card(digits: Column) -> Column:
    """Whether the last digit checks the others."""
    return F.call_function("luhn_check", digits)


def like_format(value: Column, digest: Column, keep: Column) -> Column:
    """Each letter and digit after the first ``keep`` characters replaced by another of its case and script."""

    def other(c: Column, i: Column) -> Column:
        drawn = reduce(
            lambda rest, kind: F.when(c.rlike(f"^{kind}$"), F.substr(F.lit(ALPHABETS[kind]), number(digest, i, len(ALPHABETS[kind])) + 1, F.lit(1))).otherwise(rest),
            reversed(ALPHABETS), c,
        )
        return F.when(i < keep, c).otherwise(drawn)

    return F.array_join(F.transform(F.split(value, ""), other), "")


def hexadecimal(value: Column, digest: Column) -> Column:
    """Digits of the digest in the length and letter case of a hexadecimal string."""
    drawn = F.substr(F.concat(digest, digest), F.lit(1), F.length(value))
    mixed = F.zip_with(F.split(value, ""), F.split(drawn, ""), lambda c, d: F.when(c.rlike("[A-F]"), F.upper(d)).otherwise(d))
    return F.when(value == F.lower(value), drawn).when(value == F.upper(value), F.upper(drawn)).otherwise(F.array_join(mixed, ""))


def made_up_name(word: Column, digest: Column, lean: Column, attempt: Column, script: str) -> Column:
    """A name with the ending of a gender if the word is mostly a first name of it; each attempt adds a syllable, so names never run out."""
    parts, her, his = SYLLABLES[script]
    syllables = F.array(*(F.element_at(F.array(*map(F.lit, parts)), number(digest, i, len(parts)) + 1) for i in range(16)))
    ending = F.when(lean > 0, her).when(lean < 0, his).otherwise("")
    name = F.initcap(F.concat(F.array_join(F.slice(syllables, F.lit(1), F.least(attempt + 4, F.lit(16))), ""), ending))
    return F.when(word == F.upper(word), F.upper(name)).otherwise(name)


def surrogate(kind: Column, value: Column, lean: Column, key: str, attempt: Column) -> Column:
    """The surrogate of an entity at the given attempt; ``lean`` is above zero for female first names and below for male ones."""
    salted = F.concat(F.lit(key), F.lit("/"), attempt.cast("string"), F.lit("/"))
    digest = F.sha2(F.concat(salted, kind, F.lit("/"), value), 512)
    plain = like_format(value, digest, F.lit(0))
    body = F.substr(plain, F.lit(1), F.length(plain) - 1)
    bare = F.regexp_replace(value, "[ -]", "")
    checked = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), lambda v: valid_card(F.regexp_replace(v, "[ -]", "")))
    # The domain is one that no one can register.
    email = F.concat(F.regexp_extract(plain, r"^[^@]*@[^.]*", 0), F.lit(".example.com"))
    ip = F.concat_ws(".", *((number(digest, i, 254) + 1).cast("string") for i in range(4)))
    code = F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0))
    # Spellings of a name that differ in letter case only stay alike.
    named = F.sha2(F.concat(salted, F.lit("name/"), F.lower(value)), 512)
    name = (
        F.when(value.rlike(r"\p{IsCyrillic}"), made_up_name(value, named, lean, attempt, "cyrillic"))
        .when(value.rlike(r"\p{IsGreek}"), made_up_name(value, named, lean, attempt, "greek"))
        .otherwise(made_up_name(value, named, lean, attempt, "latin"))
    )
    return (
        F.when(kind == "card", F.when(valid_card(bare), F.get(checked, F.lit(0))).otherwise(plain))
        .when(kind == "email", email)
        .when(kind == "ip", ip)
        .when(kind == "secret", F.when(value.rlike("^[0-9a-fA-F]+$"), hexadecimal(value, digest)).otherwise(like_format(value, digest, F.lit(4))))
        .when(kind == "iban", like_format(value, digest, F.lit(2)))
        .when(kind == "phone", like_format(value, digest, code))
        .when(kind == "name", name)
        .otherwise(plain)
    )


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """value, surrogate for every distinct ``value``; no two surrogates are equal and none is a real value.

    ``values`` also says whether a value is a name (``name``) and how often it is a woman's first name
    less how often a man's (``lean``).
    """
    kind = reduce(lambda rest, k: F.when(F.col("value").rlike(f"^(?:{KINDS[k]})$"), k).otherwise(rest), reversed(ORDER), F.lit("other"))
    draw = lambda t: t.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.col("lean"), key, F.col("attempt")))
    once = values.groupBy("value", "name").agg(F.sum("lean").alias("lean"))
    once = once.select("value", F.when(F.col("name"), "name").otherwise(kind).alias("kind"), "lean", F.lit(0).alias("attempt"))
    table = stored(draw(once), "surrogates")
    while True:
        shared = table.groupBy("surrogate").agg(F.min("value").alias("first"), F.count("*").alias("n")).where("n > 1")
        clashes = table.join(shared, "surrogate").where("value <> first").select("value")
        real = table.select(F.col("value").alias("surrogate"))
        clashes = clashes.union(table.join(real, "surrogate", "left_semi").select("value")).distinct()
        clashes = stored(clashes, "clashes")
        if not clashes.limit(1).count():
            return table.select("value", "surrogate")
        again = table.join(clashes, "value", "left_semi").withColumn("attempt", F.col("attempt") + 1)
        table = stored(table.join(clashes, "value", "left_anti").unionByName(draw(again)), "surrogates")


def secret_key() -> str:
    """The key in the environment variable CORPUS_KEY, or else a random one, with which surrogates differ from run to run."""
    return os.environ.get("CORPUS_KEY") or secrets.token_hex(32)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every detected entity in ``text`` replaced, and ``n_replaced``, the number of entities found.

    Needs ``doc_id`` and ``text``; all other columns are returned unchanged (one named
    n_replaced is replaced). The same ``key`` gives the same surrogates on the same corpus;
    whoever knows it can test guesses, so an empty one is refused. Names that repeat without a
    form of address are replaced too, unless the document also has the word in lower case.
    Null texts stay null with 0 replacements; repeated rows are all kept; documents with a
    null doc_id are treated like any other.
    """
    if not key:
        raise ValueError("personal data needs a secret key")
    suspect = F.contains("text", F.lit("@")) | F.col("text").rlike(TRACE)
    found = F.when(suspect, F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
    # Rows are told apart by content, so those without an id don't form one group.
    row = F.xxhash64("doc_id", "text")
    marked = docs.drop("n_replaced").withColumn("__found", found).withColumn("__row", row)

    person = F.col("entity").rlike(TITLE)
    names = F.split(F.regexp_replace("entity", TITLE, ""), " ")
    gender = F.when(F.col("entity").rlike(rf"^(?:{FEMALE})\.? "), 1).otherwise(-1)
    uses = docs.select(row.alias("__row"), "text", F.explode(found).alias("entity"))
    uses = uses.select("__row", "text", person.alias("name"), gender.alias("gender"), F.when(person, names).otherwise(F.array("entity")).alias("parts"))
    uses = uses.select("__row", "text", "name", "gender", F.size("parts").alias("n"), F.posexplode("parts").alias("at", "value"))
    lean = F.when(F.expr("name and n = 2 and at = 0"), F.col("gender")).otherwise(0)
    ordinary = F.rlike("text", F.concat(F.lit(r"(?<!\p{L})"), F.lower("value"), F.lit(r"(?!\p{L})")))
    alone = F.when(F.col("name"), ~ordinary).otherwise(False)
    uses = uses.select("__row", "value", "name", lean.alias("lean"), alone.alias("alone"))
    uses = stored(uses.groupBy("__row", "value", "name").agg(F.sum("lean").alias("lean"), F.max("alone").alias("alone")), "entities")

    pairs = uses.join(surrogate_table(uses, key), "value")
    # One row per document: its own entities only.
    maps = pairs.groupBy("__row").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("__map"),
        F.map_from_entries(F.collect_list(F.when(F.col("alone"), F.struct("value", "surrogate")))).alias("__alone"),
    )
    joined = marked.join(maps, "__row", "left")

    def with_names(piece: Column) -> Column:
        """Text between entities with the names that stand alone replaced."""
        new = F.transform(F.regexp_extract_all(piece, F.lit(BARE), F.lit(0)), lambda w: F.coalesce(F.col("__alone")[w], w))
        return F.array_join(F.flatten(F.zip_with(F.split(piece, BARE, -1), new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")

    def replaced(entity: Column) -> Column:
        """The surrogate of an entity; of a person, the form of address and the surrogates of the names."""
        words = F.transform(F.split(F.regexp_replace(entity, TITLE, ""), " "), lambda w: F.col("__map")[w])
        return F.coalesce(F.col("__map")[entity], F.concat(F.regexp_extract(entity, TITLE, 0), F.array_join(words, " ")))

    between = F.split("text", ENTITY, -1)
    between = F.when(F.size("__alone") > 0, F.transform(between, with_names)).otherwise(between)
    mixed = F.array_join(F.flatten(F.zip_with(between, F.transform("__found", replaced), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    n = F.coalesce(F.size("__found"), F.lit(0))
    return joined.withColumns(
        {"text": F.when(n > 0, mixed).otherwise(F.col("text")), "n_replaced": F.greatest(n, F.lit(0)).cast("long")}
    ).drop("__found", "__map", "__alone", "__row")
