"""Replacement of personal data by keyed, type-consistent surrogates.

E-mail addresses, phone numbers, IP addresses, card and identity numbers, access
secrets and titled person names are found by pattern.  A surrogate is drawn from
a keyed hash of the entity, so the same entity has the same surrogate everywhere,
and keeps its format: separators, letter case and length, the country code of a
phone number, the script and gender of a name.

Names without a title are found by their parts: a common given name makes the
capitalised word behind it a family name, and two names that any text has
together after a title are known everywhere.  A single family name is only known
in the texts that have it after a title, as elsewhere it may be an ordinary word.
A name found in a text is replaced wherever that text has it.  Names in scripts
without capitals are not found.

Two entities never share a surrogate and no surrogate equals a real entity:
the distinct entities are checked against each other, and those in conflict
are drawn again until none is left.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.sources.workspace import materialize, staging

# Groups that may repeat without limit are possessive: others take stack for each repetition.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_GAP = r"[ \u00a0.-]"
_ALONE = r"(?<![\p{L}\p{N}+])(?<!\d[./:,-])"
PHONE = "|".join((
    rf"(?<![\p{{L}}\p{{N}}+])(?:\+\d{{1,3}}{_GAP}?)?(?:\(\d{{2,4}}\){_GAP}?|\d{{3}}[.-])\d{{3}}{_GAP}?\d{{4}}(?!\d)",
    rf"(?<!\w)\+\d(?:{_GAP}?\d){{7,13}}(?!\d)",
    # An area code in brackets before a number of any grouping: +44 (0)20 7946 0958, (020) 7946 0958.
    rf"(?<!\w)(?:\+\d{{1,3}}{_GAP}?\(\d{{1,4}}\)|\(0\d{{1,4}}\))(?:{_GAP}?\d){{6,10}}?(?!\d)",
    # National numbers with their leading zero, but no dates: 020 7946 0958, 01 23 45 67 89, 030/1234567.
    rf"{_ALONE}(?!\d\d[./-]\d\d[./-](?:19|20)\d\d(?!\d))00?[1-9](?:(?:{_GAP}|/)?\d){{7,12}}?(?!\d)",
    # Ten digits; those that start with 1 in one piece are mostly points in time.
    rf"{_ALONE}(?:\d{{3}}[ \u00a0]\d{{3}}{_GAP}\d{{4}}|[6-9]\d{{4}}[ \u00a0]\d{{5}}|[2-9]\d{{9}})(?![\p{{L}}\p{{N}}])",
    # Chinese mobile numbers.
    rf"{_ALONE}1[3-9]\d(?:{_GAP}?\d{{4}}){{2}}(?![\p{{L}}\p{{N}}])",
    # Short and foreign groupings only behind a word that announces them.
    rf"(?<=\b(?i:phone|tel|telefon|telephone|teléfono|téléphone|mobile|mobil|cell|fax|call|телефон|тел)[.:]{{0,2}} {{0,2}})"
    rf"(?=\d(?:{_GAP}?\d){{6}})\d{{2,5}}(?:{_GAP}?\d{{2,4}}){{1,4}}(?!\d)",
))
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)"
_HEX = "[0-9A-Fa-f]"
#: IPv6, in full or shortened; the first digits in use tell it from other text with '::'.
LONG_ADDRESS = (
    rf"(?<![\p{{L}}\p{{N}}:])(?:(?:{_HEX}{{1,4}}:){{7}}{_HEX}{{1,4}}"
    rf"|(?:[23]{_HEX}{{3}}|[Ff][C-Fc-f]{_HEX}{{2}})(?::{_HEX}{{1,4}}){{0,6}}::(?:{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{0,5}})?)(?!:?[\p{{L}}\p{{N}}])"
)
CARD = r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])"
#: US, British, Spanish, Brazilian, Chinese and Indian numbers of persons.
IDENTITY = rf"{_ALONE}(?:" + "|".join((
    r"\d{3}-\d{2}-\d{4}|\d{3} \d{2} \d{4}",
    r"[A-Z]{2} ?\d{2} ?\d{2} ?\d{2} ?[A-D]",
    r"(?:\d{8}|[XYZ]-?\d{7})-?[A-HJ-NP-TV-Z]",
    r"\d{3}\.\d{3}\.\d{3}-\d{2}",
    r"\d{17}[Xx]",
    r"(?!(?:(?:19|20)\d\d[ -]?){3})[2-9]\d{3}[ -]\d{4}[ -]\d{4}",
)) + r")(?!-?[\p{L}\p{N}])"
#: Bank accounts, and identity numbers and passwords behind a word that announces them.
ACCOUNT = r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\p{N}])"
ANNOUNCED = (
    r"(?<=\b(?i:ssn|social security number)[:#]{0,1} {0,2})\d{9}(?!\d)"
    r"|(?<=\b(?i:password|passwort|passwd|contraseña|mot de passe|пароль) {0,1}[:=] {0,2})[^\s,;]{5,}"
)
SECRET = r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+"
ANY = "|".join((EMAIL, ANNOUNCED, ACCOUNT, LONG_ADDRESS, PHONE, ADDRESS, CARD, IDENTITY, SECRET))

MALE_TITLES = ("Mr", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Dra", "Doctora", "Profesora", "Госпожа")
NEUTRAL_TITLES = (
    "Mx", "Dr", "Prof", "Doctor", "Professor", "Doktor", "Docteur", "Professeur", "Profesor", "Доктор", "Профессор",
)
_NAME = r"\p{Lu}[\p{L}'’-]+"
_TITLE = rf"(?:{'|'.join(MALE_TITLES + FEMALE_TITLES + NEUTRAL_TITLES)})(?!\p{{L}})"
_TITLES = rf"(?:{_TITLE}(?:\. ?| ))++(?:\p{{Lu}}\. ?)*+"
_FIRST = rf"(?!{_TITLE}){_NAME}"
_NEXT = rf"(?:(?: \p{{Lu}}\.)? {_FIRST})"
PERSON = rf"(?<!\p{{L}}){_TITLES}{_FIRST}{_NEXT}{{0,2}}"
#: Two capitalised words and more, without a leading article or preposition.
UNTITLED = (
    r"(?<![\p{L}'’-])(?!(?:The|An?|In|On|At|Of|To|By|For|From|And|Or|But|De[rmns]|Die|Das|Eine?|Im|Am|Und|L[ae]s?|Une?|El|Los|En|Y|Et|В|На|И) )"
    rf"{_FIRST}{_NEXT}++"
)
#: Common given names that are hardly ever other words.
GIVEN_NAMES = {
    "male name": """Adam Ahmed Alan Albert Alejandro Alexander Ali Andreas Andrew Anthony Antonio Arthur Benjamin Bernd Brian
        Carlos Charles Christian Christopher Daniel David Dennis Diego Donald Edward Eric Felix Fernando Francisco François
        Frank Friedrich Gary George Hans Heinrich Henry Ivan Jacob Jacques James Jason Javier Jean Jeffrey John Jonathan
        Jorge José Joseph Joshua Juan Jürgen Kenneth Kevin Klaus Larry Lars Louis Luis Manuel Marco Martin Matthew Michael
        Michel Miguel Mohamed Mohammed Muhammad Nicholas Oliver Pablo Patrick Paul Pedro Peter Philippe Pierre Raj Ralph
        Raymond Richard Robert Roger Ronald Ryan Samuel Scott Sergio Stefan Stephen Steven Thomas Timothy Tobias Walter
        William Wolfgang Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Олег Павел Пётр Сергей""",
    "female name": """Alice Amanda Amy Ana Andrea Angela Anna Anne Barbara Birgit Brenda Camille Carmen Carol Caroline
        Catherine Christine Claudia Cynthia Deborah Diana Donna Dorothy Elena Elizabeth Emily Emma Fatima Françoise Gabriele
        Hannah Heather Heike Helen Ingrid Isabel Isabelle Jennifer Jessica Julia Julie Karen Katherine Kathleen Kimberly
        Laura Linda Lisa Lucía Margaret Maria María Marie Martina Mary Melissa Michelle Monika Monique Nancy Nathalie Nicole
        Olivia Pamela Patricia Petra Pilar Priya Rachel Rebecca Renate Sabine Samantha Sandra Sarah Sharon Sofia Sophie
        Stephanie Susan Susanne Sylvie Teresa Theresa Ursula Victoria Анна Елена Екатерина Ирина Мария Наталья Ольга
        Светлана Татьяна""",
}

#: Syllables that surrogate names are made of, by script.
SYLLABLES = {
    "Latin": "ba de fi ga ho ka le mi no pa re si to va we zu",
    "Cyrillic": "ба ве ги да жо ка ле ми но па ре си то фа хе зу",
    "Greek": "βα γε δι ζα θο κα λε μι νο πα ρε σι το φα χε ξυ",
}
#: Endings of surrogate names by script: male and female given names, surnames.
ENDINGS = {"Latin": ("n", "na", "rt"), "Cyrillic": ("н", "на", "рт"), "Greek": ("ς", "να", "ρη")}


def _picked(letters: str, seed: Column, turn: Column) -> Column:
    return F.substring(F.lit(letters), F.pmod(F.xxhash64(seed, turn), F.lit(len(letters))).cast("int") + 1, F.lit(1))


def _same_shape(value: Column, seed: Column, hexadecimal: Column) -> Column:
    """Replace digits by digits and letters by letters of the same case."""

    def one(c: Column, i: Column) -> Column:
        return (
            F.when(c.between("0", "9"), _picked("0123456789", seed, i))
            .when(hexadecimal & c.between("a", "f"), _picked("abcdef", seed, i))
            .when(hexadecimal & c.between("A", "F"), _picked("ABCDEF", seed, i))
            .when(c.rlike(r"\p{Lu}"), _picked("ABCDEFGHIJKLMNOPQRSTUVWXYZ", seed, i))
            .when(c.rlike(r"\p{L}"), _picked("abcdefghijklmnopqrstuvwxyz", seed, i))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _new_name(kind: Column, value: Column, seed: Column, attempt: Column) -> Column:
    """A name of three syllables, one more with each further attempt, in the value's script."""
    picks = F.transform(F.sequence(F.lit(1), attempt + 3), lambda i: F.pmod(F.xxhash64(seed, i), F.lit(16)).cast("int"))
    made = None
    for script, syllables in SYLLABLES.items():
        parts = F.transform(picks, partial(F.get, F.array(*map(F.lit, syllables.split()))))
        male, female, family = ENDINGS[script]
        end = F.when(kind == "male name", male).when(kind == "female name", female).otherwise(family)
        name = F.initcap(F.concat(F.array_join(parts, ""), end))
        made = name if made is None else F.when(value.rlike(rf"\p{{Is{script}}}"), name).otherwise(made)
    return made


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The keyed replacement of an entity; another ``attempt`` gives another one."""
    seed = F.sha2(F.concat_ws("\u0001", F.lit(key), kind, value, attempt.cast("string")), 256)
    hexadecimal = (kind == "long address") | value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")
    at = F.instr(value, "@")
    ending = F.element_at(F.array(*map(F.lit, ("com", "org", "net"))), F.pmod(F.xxhash64(seed), F.lit(3)).cast("int") + 1)
    # Addresses can be so short that all of a shape are taken: they get longer with each attempt.
    more = F.when(attempt > 0, F.array_join(F.transform(F.sequence(F.lit(1), attempt), lambda i: _picked("0123456789", seed, -i)), ""))
    email = F.concat(
        F.coalesce(more, F.lit("")), _same_shape(F.regexp_extract(value, r"^([^@]+@[^.]+)", 1), seed, F.lit(False)), F.lit(".example."), ending
    )
    octets = F.transform(
        F.sequence(F.lit(1), F.lit(4)), lambda i: (F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string")
    )
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-])|\+\d)?", 1)
    phone = F.concat(country, _same_shape(F.substring(value, F.length(country) + 1, F.length(value)), seed, F.lit(False)))
    return (
        F.when((kind == "email") & (at > 0), email)
        .when(kind == "phone", phone)
        .when(kind == "address", F.array_join(octets, "."))
        .when(kind.endswith("name"), _new_name(kind, value, seed, attempt))
        .otherwise(_same_shape(value, seed, hexadecimal))
    )


def _words(names: Column) -> Column:
    """The names in a run of them, without initials."""
    return F.filter(F.split(names, " "), lambda word: ~word.endswith("."))


def _persons(text: Column) -> Column:
    """The words of each titled person in a text, with the kind of name each is."""

    def parts(person: Column) -> Column:
        titles = F.regexp_extract(person, f"^{_TITLES}", 0)
        spelled = _words(F.substring(person, F.length(titles) + 1, F.length(person)))
        given = (
            F.when(titles.rlike(rf"(?<!\p{{L}})(?:{'|'.join(MALE_TITLES)})(?!\p{{L}})"), "male name")
            .when(titles.rlike(rf"(?<!\p{{L}})(?:{'|'.join(FEMALE_TITLES)})(?!\p{{L}})"), "female name")
            .otherwise("given name")
        )
        return F.transform(
            spelled,
            lambda name, i: F.struct(
                name.alias("value"), F.when((i == 0) & (F.size(spelled) > 1), given).otherwise("family name").alias("kind")
            ),
        )

    return F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), parts)


def _names(text: Column) -> Column:
    """The words of all titled persons in a text."""
    return F.flatten(_persons(text))


def _untitled(texts: DataFrame, stage) -> DataFrame:
    """(text_hash, known): the names in each text that are known by their parts, with their kinds."""
    common = F.array(*(F.struct(F.lit(n).alias("first"), F.lit(k).alias("given_kind")) for k, v in GIVEN_NAMES.items() for n in v.split()))
    given = texts.sparkSession.range(1).select(F.inline(common))

    def pairs(words: Column, name: Callable[[Column], Column]) -> Column:
        return F.zip_with(
            F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words)),
            lambda word, following: F.struct(name(word).alias("first"), name(following).alias("second"), word.alias("_word")),
        )

    titled = texts.where(F.col("text").rlike(PERSON)).select(F.explode(_persons(F.col("text"))).alias("p"))
    together = titled.select(F.inline(pairs(F.col("p"), lambda word: word["value"]))).groupBy("first", "second").agg(
        F.max("_word.kind").alias("titled_kind")
    )
    found = F.flatten(F.transform(F.regexp_extract_all("text", F.lit(UNTITLED), F.lit(0)), lambda names: pairs(_words(names), lambda word: word)))
    sure = (
        texts.select("text_hash", F.inline(F.array_distinct(found))).drop("_word")
        .join(given, "first", "left").join(stage(together), ["first", "second"], "left")
        .withColumn("given_kind", F.coalesce("given_kind", "titled_kind")).where("given_kind is not null")
    )
    both = F.array(
        F.struct(F.col("first").alias("value"), F.col("given_kind").alias("kind")),
        F.struct(F.col("second").alias("value"), F.lit("family name").alias("kind")),
    )
    return stage(
        sure.select("text_hash", F.explode(both).alias("n")).groupBy("text_hash").agg(F.sort_array(F.collect_set("n")).alias("known"))
    )


def _kind(value: Column, names: Column) -> Column:
    same = F.filter(names, lambda n: n["value"] == value)
    gendered = F.filter(same, lambda n: n["kind"] != "given name")
    return (
        F.when(F.size(same) > 0, F.coalesce(F.get(gendered, F.lit(0))["kind"], F.lit("given name")))
        .when(value.contains("@"), "email")
        .when(value.rlike(f"^(?:{ADDRESS})$"), "address")
        .when(value.rlike(f"^(?:{LONG_ADDRESS})$"), "long address")
        .when(value.rlike(f"^(?:{CARD})$"), "card")
        .when(value.rlike(f"^(?:{IDENTITY})$"), "identity")
        .when(value.rlike(r"^[+(\d][\d \u00a0()./-]*$"), "phone")
        .otherwise("secret")
    )


def _with_entities(rows: DataFrame) -> DataFrame:
    """Add the pattern that finds a text's entities and the entities, in order of appearance.

    ``known`` has the names that the text holds without a title, or is null.
    """
    titled = F.when(F.col("text").rlike(PERSON), _names(F.col("text"))).otherwise(F.array())
    named = rows.withColumn("names", F.concat(titled, F.coalesce("known", F.array())))
    may_hold = F.col("text").rlike(r"[@\d]|::") | (F.size("names") > 0)
    # Longer names first: a name may begin with another one and a hyphen.
    alone = F.array_join(F.reverse(F.array_sort(F.array_distinct(F.transform("names", lambda n: n["value"])))), "|")
    pattern = F.when(F.size("names") > 0, F.concat(F.lit(r"(?<!\p{L})(?:"), alone, F.lit(rf")(?!\p{{L}})|{ANY}"))).otherwise(ANY)
    found = F.when(may_hold, F.regexp_extract_all("text", F.col("pattern"), F.lit(0))).otherwise(F.array())
    return (
        named.withColumn("pattern", pattern)
        .withColumn("found", found)
        .withColumn("found", F.transform("found", lambda v: F.struct(v.alias("value"), _kind(v, F.col("names")).alias("kind"))))
    )


def _redrawn(entities: DataFrame, key: str, stage) -> DataFrame:
    """The entities whose first surrogate was taken, with the attempt that is free."""
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = drawn.withColumn("new", surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key))
        turn = F.row_number().over(Window.partitionBy("new").orderBy("attempt", "value", "kind"))
        real = entities.select(F.col("value").alias("new"), F.lit(True).alias("real")).distinct()
        checked = stage(
            drawn.withColumn("turn", turn).join(real, "new", "left")
            .select("value", "kind", "attempt", ((F.col("turn") > 1) | F.coalesce("real", F.lit(False))).alias("taken"))
        )
        if checked.where("taken").isEmpty():
            return checked.where("attempt > 0").drop("taken")
        drawn = checked.select("value", "kind", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace the personal data in ``text_col`` by surrogates drawn with the secret ``key``.

    Returns all columns of every row, with the new text and ``n_replaced``, the
    number of replaced mentions (a column of that name is overwritten).  Null
    and empty texts stay as they are, with 0.  The result depends only on the
    texts and the key; repeated rows are replaced alike.
    """
    others = [c for c in docs.columns if c not in (text_col, "n_replaced")]
    rows = docs.select(F.struct(*others).alias("row") if others else F.lit(None).alias("row"), F.col(text_col).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    with staging(docs.sparkSession) as stage:
        texts = rows.select("text", "text_hash").where("text is not null")
        known = _untitled(texts, stage)
        mentions = stage(
            _with_entities(texts.join(known, "text_hash", "left"))
            .select("text_hash", F.explode("found").alias("e")).select("text_hash", "e.value", "e.kind").distinct()
        )
        again = _redrawn(stage(mentions.select("value", "kind").distinct()), key, stage)
        per_text = stage(
            mentions.join(again, ["value", "kind"]).groupBy("text_hash")
            .agg(F.collect_list(F.struct("value", "kind", "attempt")).alias("again"))
            .join(known, "text_hash", "full")
        )

        def replaced(entity: Column) -> Column:
            own = F.filter("again", lambda a: (a["value"] == entity["value"]) & (a["kind"] == entity["kind"]))
            attempt = F.coalesce(F.get(own, F.lit(0))["attempt"], F.lit(0))
            return surrogate(entity["kind"], entity["value"], attempt, key)

        between = F.split("text", F.col("pattern"), -1)
        new_text = F.array_join(
            F.zip_with(between, F.transform("found", replaced), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), ""
        )
        result = _with_entities(rows.join(per_text, "text_hash", "left")).select(
            *(F.col("row")[c].alias(c) for c in others),
            F.when(F.size("found") > 0, new_text).otherwise(F.col("text")).alias(text_col),
            F.when(F.col("text").isNull(), 0).otherwise(F.size("found")).alias("n_replaced"),
        )
        return materialize(result.select(*docs.columns, *([] if "n_replaced" in docs.columns else ["n_replaced"])))
