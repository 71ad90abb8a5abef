"""Replacing personal data by made-up data of the same kind, in built-in SQL functions only.

E-mail addresses, telephone, card, account and identity numbers, IP addresses,
secrets, and names that follow a form of address are found by patterns. Each gets a
surrogate drawn from a hash of a key and the entity, so that the same entity has the
same surrogate in every document, and nobody without the key can link the two. A
surrogate keeps the format: digits stay digits, letters stay letters of their case
and script, separators stay; names keep their gender and number of words.

All words of a name after a form of address are replaced, and so is every other
mention of them in the same document. A surname's surrogate depends on the surname
alone, so "Mr John Smith", "Mr Smith" and "Smith" stay one person. Names that no form
of address introduces anywhere in a document, and inflected forms, are not recognised.

Surrogates are checked against each other and against the real entities. Where two
entities would share one, or a surrogate exists in the corpus, it is drawn again
until all are distinct.

Scale: two scans of the texts. Only the different entities are shuffled, for the
check; the few that had to be drawn again are joined to the documents that have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.sources.locations import written

_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# What may stand between a form of address and the name.
_BETWEEN = r"\.? (?:(?:Dr|Prof)\.? )?(?:(?:Dr|Prof)\.? )?(?:(?:von|van|de|del|di|du) )?(?:(?:der|den|dem|la|las|los) )?"
_TITLES = r"(?:Mr|Mrs|Ms|Miss|Herr|Frau|Señor|Señora|Monsieur|Madame|Господин|Госпожа)" + _BETWEEN
_INITIAL = r"\p{Lu}\.(?:-?\p{Lu}\.)*+(?= \p{L})"
_NAME_WORD = "(?:" + _INITIAL + r"|\p{Lu}['’]?[\p{L}\p{M}]++(?:(?!['’]s(?!\p{L}))['’-][\p{L}\p{M}]++)*+)"
_PARTICLES = r"(?:(?:von|van)(?: de[rnm]?)? |de(?: la| las| los)? |del |di |du )?"
_PHONE_WORDS = r"(?i:tel|tél|phone|téléphone|telefon|teléfono|fon|mobile|mobil|móvil|handy|тел|телефон)[.:]{0,2} {0,2}"
#: Telephone numbers as written in English, German, French, Spanish and Russian texts.
#: Undivided digits count only with a prefix that ordinary numbers lack, or after a word for telephone.
_PHONES = [
    r"(?:\+|00)33[ .-]?(?:\(0\) ?)?[1-9](?:[ .-]?\d\d){4}",
    r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}",
    r"\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}",
    r"(?:\+|00)[1-9](?:[ ./()-]{0,2}\d){7,14}",
    r"(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}",
    r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})",
    r"(?<!ISBN(?:-10)?:? ?)0[1-9]\d{8,10}",
    r"(?=(?:[ /()-]{0,3}\d){8})(?:0[1-9]\d{1,4}(?: ?[/-] ?| )|\(0[1-9]\d{1,4}\) ?)\d{2,9}(?:[ -]\d{2,5}){0,3}",
    # Nine digits in threes may also be an amount: part of a longer number, a round one, or one of money.
    r"(?<!\d[ .,]|[$€£] ?)[6-9]\d\d(?: \d{3} (?!000)\d{3}|-\d{3}-\d{3})(?![ .,]\d| ?(?:[%€$£]|euro|dollar|Euro|Dollar|евро|руб))",
    r"(?<!\d[ .,])(?:[6-9]\d\d(?:(?: \d\d){3}|(?:-\d\d){3})|[89]\d \d{3} \d\d \d\d)",
    r"8(?: \d{3} |-\d{3}-| ?\(\d{3}\) ?)\d{3}[ -]\d\d[ -]?\d\d|8[3489]\d{9}",
]
_SECRET_NAMES = r"(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)"
#: Patterns by kind; the first that matches at a place counts. None starts inside a word.
#: Of the numbers that look like a card's, those with a wrong check digit are ordinary ones.
KINDS = {
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": r"(?<!\.)" + _OCTET + r"(?:\." + _OCTET + r"){3}(?!\.?[\p{L}\p{N}])",
    "secret": r"(?<=[:=\s\"'])(?=[\p{L}\p{N}+/_=-]{8})(?<=[:=]\s{0,3}[\"']?)(?<=" + _SECRET_NAMES + r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?)[\p{L}\p{N}+/_=-]{8,}"
    r"|(?=[a-f]*[0-9])[0-9a-f]{32,}" + _END,
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?" + _END,
    "phone": "(?:" + "|".join(_PHONES) + ")" + _END + r"|(?=\d)(?<=" + _PHONE_WORDS + r")\d{6,12}" + _END,
    "identity": r"\d{3}-\d{2}-\d{4}" + _END,
    "card": r"(?:[3-6]\d{13,18}|2[2-7]\d{14}|(?:[3-6]\d{3}|2[2-7]\d\d)(?:(?: \d{4}){3}|(?:-\d{4}){3}| \d{6} \d{4,5}|-\d{6}-\d{4,5})(?: \d{1,3})?)" + _END,
    "name": r"(?=\p{Lu})(?<= )(?<=(?<![\p{L}\p{N}])" + _TITLES + r")(?!(?:Dr|Prof)\b)" + _NAME_WORD + "(?: " + _PARTICLES + _NAME_WORD + ")*+",
}
ENTITY = r"(?<![\p{L}\p{N}])(?:" + "|".join(KINDS.values()) + ")"
#: A text without any of these characters and words has no entity.
HINT_CHARACTERS, HINT_WORDS = "[0-9@:=]", ["Mr", "Ms", "Miss", "Herr", "Frau", "Señor", "Monsieur", "Madame", "Госпо"]
FEMALE_TITLE = r"(?:Mrs|Ms|Miss|Frau|Señora|Madame|Госпожа)" + _BETWEEN + "$"

ORDINARY = "ordinary"  # kind of a number that stays as it is

#: Characters that replace each other.
ALPHABETS = [
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüý",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
]
#: First names by script and gender, and syllables of which last names are made.
FIRST_NAMES = {
    ("latin", "f"): "Anna Clara Elena Emma Eva Ida Julia Laura Lea Lina Maria Mia Nora Olivia Rosa Sofia".split(),
    ("latin", "m"): "Adam Anton David Elias Emil Felix Hugo Jonas Leo Lucas Martin Noah Oscar Paul Samuel Victor".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Инна Ирина Лидия Мария Надежда Нина Ольга Полина Раиса Софья Татьяна Юлия".split(),
    ("cyrillic", "m"): "Алексей Антон Борис Виктор Глеб Денис Иван Игорь Кирилл Лев Максим Никита Олег Павел Роман Тимур".split(),
}
#: Three syllables make some 400,000 last names, so that few are drawn twice.
SYLLABLES = {
    "latin": [c + v for c in "bdfghklmnprstvz" for v in "aeiou"],
    "cyrillic": [c + v for c in "бвгдзклмнпрстфх" for v in "аеиоу"],
}


def _kind(entity: Column, before: Column) -> Column:
    """The kind of an entity that ``ENTITY`` found."""
    whole = {k: entity.rlike(f"^(?:{p})$") for k, p in KINDS.items() if k not in ("secret", "name")}
    kind = F.when(entity.contains("@") & whole["email"], "email")
    for name in ("ip", "iban", "phone", "identity"):
        kind = kind.when(whole[name], name)
    valid = F.call_function("luhn_check", F.regexp_replace(entity, "[ -]", ""))
    kind = kind.when(whole["card"], F.when(valid, "card").otherwise(ORDINARY))
    kind = kind.when(entity.rlike(r"^\d{6,12}$") & before.rlike(_PHONE_WORDS + "$"), "phone")
    named = before.rlike(_TITLES + "$")
    return kind.when(named, F.when(before.rlike(FEMALE_TITLE), "name-f").otherwise("name-m")).otherwise("secret")


def _canonical(entity: Column) -> Column:
    """What stays of an entity however it is written."""
    return F.lower(F.regexp_replace(entity, r"[ ()/-]", ""))


def _surname(name: Column) -> Column:
    return F.substring_index(name, " ", -1)


def _cased(word: Column, like: Column) -> Column:
    return F.when((F.upper(like) == like) & (F.length(like) > 1) & ~like.endswith("."), F.upper(word)).otherwise(word)


def _pick(values: list[str], digest: Column, i: Column) -> Column:
    place = F.conv(F.substring(digest, 2 * F.pmod(i, F.lit(32)) + 1, F.lit(2)), 16, 10).cast("int")
    return F.get(F.array(*map(F.lit, values)), F.pmod(place, F.lit(len(values))))


def _name_digest(kind: Column, word: Column, attempt: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), kind, F.lower(word), attempt.cast("string"), F.lit(key)).cast("binary"), 256)


def _by_script(word: Column, make) -> Column:
    return F.when(word.rlike(r"^\p{IsCyrillic}"), make("cyrillic")).otherwise(make("latin"))


def _syllables(script: str, digest: Column, count: Column) -> Column:
    return F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: _pick(SYLLABLES[script], digest, i)), "")


def _new_surname(word: Column, attempt: Column, key: str) -> Column:
    digest = _name_digest(F.lit("surname"), word, attempt, key)
    return _cased(_by_script(word, lambda script: F.initcap(_syllables(script, digest, attempt + 3))), word)


def _new_given_names(kind: Column, name: Column, attempt: Column, key: str) -> Column:
    """Surrogates of all words before the surname; initials stay initials and particles
    as they are. A name drawn again gets longer given names, of which there are more."""

    def one(word: Column) -> Column:
        digest = _name_digest(kind, word, attempt, key)

        def given(script: str) -> Column:
            first = F.when(kind == "name-f", _pick(FIRST_NAMES[script, "f"], digest, F.lit(0))).otherwise(_pick(FIRST_NAMES[script, "m"], digest, F.lit(0)))
            return F.when(attempt > 0, F.concat(first, _syllables(script, digest, attempt + 1))).otherwise(first)

        new = _by_script(word, given)
        initial = F.concat(F.substring(new, 1, 1), F.lit("."))
        return F.when(word.rlike(r"^\p{Ll}"), word).when(word.endswith(".") & (attempt == 0), initial).otherwise(_cased(new, word))

    words = F.split(name, " ")
    return F.array_join(F.transform(F.slice(words, F.lit(1), F.size(words) - 1), one), " ")


def _surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity other than a name."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, _canonical(entity), attempt.cast("string"), F.lit(key)).cast("binary"), 256)
    draw = lambda i: F.conv(F.substring(digest, 2 * F.pmod(i, F.lit(32)) + 1, F.lit(2)), 16, 10).cast("int")

    def exchanged(text: Column) -> Column:
        def one(char: Column, i: Column) -> Column:
            # The place among letters and digits, so that separators change nothing.
            place = F.length(F.regexp_replace(F.substring(text, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
            result = F.when(F.lit(False), char)
            for alphabet in ALPHABETS:
                new = F.substring(F.lit(alphabet), F.pmod(draw(place), F.lit(len(alphabet))) + 1, F.lit(1))
                result = result.when(F.instr(F.lit(alphabet), char) > 0, new)
            return result.otherwise(char)

        return F.array_join(F.transform(F.split(text, ""), one), "")

    kept_start = F.regexp_extract(entity, r"^\+(?:\d{1,3}(?=[ .(-])|(?:[17]|33|34|4[1349])(?=\d))|^[A-Z]{2}(?=\d{2})", 0)  # a country's code
    kept_end = F.regexp_extract(entity, r"\.[^.@]+$", 0)  # a top-level domain
    hexadecimal = F.translate(exchanged(entity), "ghijklmnopqrstuvwxyz", "abcdefabcdefabcdefab")
    longer = F.when(attempt > 3, F.substring(digest, F.lit(1), attempt - 3)).otherwise("")  # for addresses too short to differ
    return (
        F.when(kind == "email", F.concat(longer, exchanged(F.substring(entity, F.lit(1), F.length(entity) - F.length(kept_end))), kept_end))
        .when(kind == "ip", F.concat_ws(".", *(F.pmod(draw(F.lit(i)), F.lit(254)) + 1 for i in range(4))))
        .when(kind.isin("phone", "iban"), F.concat(kept_start, exchanged(F.substring(entity, F.length(kept_start) + 1, F.length(entity)))))
        .when(entity.rlike("^[0-9a-f]+$") & (kind == "secret"), hexadecimal)
        .otherwise(exchanged(entity))
    )


def _with_entities(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with ``_parts``, the texts around the entities, and ``_entities``: (kind, entity)."""
    hint = F.col(text_col).rlike(HINT_CHARACTERS)
    for word in HINT_WORDS:
        hint = hint | F.contains(F.col(text_col), F.lit(word))
    hinted = F.when(hint, F.col(text_col))
    found = F.transform(
        F.regexp_extract_all(F.col(text_col), F.lit(ENTITY), F.lit(0)),
        lambda e, i: F.struct(_kind(e, F.get("_parts", i)).alias("kind"), e.alias("entity")),
    )
    return docs.withColumn("_parts", F.split(hinted, ENTITY)).withColumn("_entities", F.when(F.size("_parts") > 1, found))


def _with_mentions(found: DataFrame, text_col: str) -> DataFrame:
    """``found`` with ``_names``, its entities that are names, and with every other mention
    of their words among ``_parts`` and ``_entities``, as entities of kind "mention"."""
    words = F.flatten(F.transform("_names", lambda e: F.split(e.entity, " ")))
    words = F.filter(words, lambda w: w.rlike(r"^\p{Lu}.*[^.]$"))
    spelt = F.flatten(F.transform(words, lambda w: F.array(w, F.upper(w), F.initcap(w))))
    # Longer words first, so that a double name is not taken for its first half.
    either = F.array_join(F.sort_array(F.array_distinct(spelt), asc=False), "|")
    pattern = F.concat(F.lit(ENTITY[:-1] + "|(?:"), either, F.lit(r")(?![\p{L}\p{M}\p{N}]))"))
    entities = F.transform(
        F.regexp_extract_all(F.col(text_col), F.col("_pattern"), F.lit(0)),
        lambda e, i: F.struct(
            F.when(F.array_contains("_spelt", e) & ~F.get("_parts", i).rlike(_TITLES + "$"), "mention").otherwise(_kind(e, F.get("_parts", i))).alias("kind"), e.alias("entity")
        ),
    )
    named = F.size("_spelt") > 0
    return (
        found.withColumn("_names", F.filter("_entities", lambda e: e.kind.startswith("name")))
        .withColumn("_spelt", F.when(F.size("_names") > 0, spelt))
        .withColumn("_pattern", F.when(named, pattern))
        .withColumn("_parts", F.when(named, F.split(F.col(text_col), F.col("_pattern"))).otherwise(F.col("_parts")))
        .withColumn("_entities", F.when(named, entities).otherwise(F.col("_entities")))
        .drop("_spelt", "_pattern")
    )


def _drawn_by_itself(entity: Column) -> Column:
    """What surrogates are drawn for: a name's surname, and its given names if it has any."""
    surname = F.struct(F.lit("surname").alias("kind"), _surname(entity.entity).alias("entity"))
    return (
        F.when(entity.kind == ORDINARY, F.filter(F.array(entity), lambda e: F.lit(False)))
        .when(~entity.kind.startswith("name"), F.array(entity))
        .when(entity.entity.contains(" "), F.array(surname, entity))
        .otherwise(F.array(surname))
    )


def _redrawn(entities: DataFrame, key: str) -> DataFrame | None:
    """``kind, canonical, attempt`` of the entities whose first surrogate is taken; None if there are none."""
    real = written(entities.groupBy("kind", _canonical(F.col("entity")).alias("canonical")).agg(F.min("entity").alias("entity")), "entities")
    taken = real.select(F.col("canonical").alias("drawn")).distinct()
    redrawn = None
    while True:
        state = real.withColumn("attempt", F.lit(0))
        if redrawn is not None:
            state = real.join(redrawn, ["kind", "canonical"], "left").withColumn("attempt", F.coalesce("attempt", F.lit(0)))
        kind, entity, attempt = F.col("kind"), F.col("entity"), F.col("attempt")
        # Given names need to differ only among the bearers of one surname.
        given = F.concat_ws("|", _new_given_names(kind, entity, attempt, key), _surname(entity))
        new = F.when(kind == "surname", _new_surname(entity, attempt, key)).when(kind.startswith("name"), given).otherwise(_surrogate(kind, entity, attempt, key))
        drawn = state.withColumn("drawn", _canonical(new))
        first = drawn.groupBy("drawn").agg(F.min(F.struct("kind", "canonical")).alias("first"), F.count("*").alias("n")).where("n > 1")
        clashes = drawn.join(first, "drawn").where(F.struct("kind", "canonical") != F.col("first"))
        again = clashes.select("kind", "canonical").union(drawn.join(taken, "drawn", "left_semi").select("kind", "canonical")).distinct()
        again = written(again.withColumn("more", F.lit(1)), "entities-again")
        if again.isEmpty():
            return redrawn
        redrawn = written(
            state.join(again, ["kind", "canonical"], "left").select("kind", "canonical", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt")).where("attempt > 0"),
            "entities-redrawn",
        )


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text, and ``replaced``: (kind, surrogate) in order.

    Nothing else in a text changes. Every row stays, repeated ones get equal texts, and
    a null text stays null. Ids may be missing or repeated. A column ``replaced`` is
    itself replaced; the other columns stay as they are.
    """
    kept = [c for c in docs.columns if c != "replaced"]
    # Beside the text all columns are one, so that no name used on the way can clash with theirs.
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(text_col).alias("text"))
    found = _with_entities(texts, "text")
    drawn_for = F.flatten(F.transform("_entities", _drawn_by_itself))
    redrawn = _redrawn(texts.select("text").transform(_with_entities, "text").select(F.explode_outer(drawn_for).alias("e")).select("e.*").where("entity is not null"), key)
    attempt = lambda kind, entity: F.lit(0)
    if redrawn is not None:
        # By text rather than by id, which may be missing: equal texts have the same entities.
        here = found.select(F.xxhash64("text").alias("_id"), F.explode(drawn_for).alias("e")).select("_id", "e.kind", _canonical(F.col("e.entity")).alias("canonical"))
        pairs = F.collect_set(F.struct(F.concat_ws("|", "kind", "canonical").alias("name"), "attempt"))
        again = here.join(redrawn, ["kind", "canonical"]).groupBy("_id").agg(F.map_from_entries(pairs).alias("_again"))
        found = found.withColumn("_id", F.xxhash64("text")).join(again, "_id", "left").drop("_id")
        attempt = lambda kind, entity: F.coalesce(F.try_element_at("_again", F.concat_ws("|", kind, _canonical(entity))), F.lit(0))

    def new_name(e: Column) -> Column:
        surname = _new_surname(_surname(e.entity), attempt(F.lit("surname"), _surname(e.entity)), key)
        given = _new_given_names(e.kind, e.entity, attempt(e.kind, e.entity), key)
        return F.when(e.entity.contains(" "), F.concat_ws(" ", given, surname)).otherwise(surname)

    # The words of all names in a document with their surrogates, for the mentions.
    aliases = F.flatten(
        F.transform(
            "_names",
            lambda e: F.zip_with(F.split(e.entity, " "), F.split(new_name(e), " "), lambda w, new: F.struct(F.lower(w).alias("word"), e.kind.alias("kind"), new.alias("surrogate"))),
        )
    )

    def mention(e: Column) -> Column:
        alias = F.get(F.filter("_aliases", lambda a: a.word == F.lower(e.entity)), F.lit(0))
        return F.struct(alias.kind.alias("kind"), _cased(F.initcap(alias.surrogate), e.entity).alias("surrogate"))

    found = _with_mentions(found, "text").withColumn("_aliases", F.when(F.size("_names") > 0, aliases))
    surrogates = F.transform(
        "_entities",
        lambda e: F.when(e.kind == "mention", mention(e))
        .when(e.kind == ORDINARY, F.struct(e.kind.alias("kind"), e.entity.alias("surrogate")))
        .when(e.kind.startswith("name"), F.struct(e.kind.alias("kind"), new_name(e).alias("surrogate")))
        .otherwise(F.struct(e.kind.alias("kind"), _surrogate(e.kind, e.entity, attempt(e.kind, e.entity), key).alias("surrogate"))),
    )
    pieces = F.zip_with("_parts", "replaced", lambda part, r: F.concat(part, F.coalesce(r.surrogate, F.lit(""))))
    return (
        found.withColumn("replaced", F.coalesce(surrogates, F.expr("cast(array() as array<struct<kind:string,surrogate:string>>)")))
        .withColumn("text", F.when(F.size("replaced") > 0, F.array_join(pieces, "")).otherwise(F.col("text")))
        .withColumn("replaced", F.filter("replaced", lambda r: r.kind != ORDINARY))
        .select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in kept], "replaced")
    )
