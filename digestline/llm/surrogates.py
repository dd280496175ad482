"""Personal data replaced by surrogates that read like the real thing.

Every person, address or number gets one keyed surrogate of its own kind in the
whole corpus, so mentions of the same one still agree and different ones still
differ. Numbers keep their format, names keep gender and script. Surrogates that
would meet another one, or a real value of the corpus, are drawn again.

People are found by a title before their name. Their title does not tell them
apart, a short form means the full name in the same text, and there their names
are replaced without a title too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digestline.llm.columns import let
from digestline.sources.sinks import write_then_read
from digestline.sources.workspace import run_folder

MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа")
_TITLES = "|".join(sorted(MALE_TITLES + FEMALE_TITLES, key=len, reverse=True))
_INITIALS = "".join(sorted({title[0] for title in MALE_TITLES + FEMALE_TITLES}))
#: A capitalised name, without the ending of a possessive.
_WORD = r"\p{Lu}(?:\p{L}|['-](?=\p{L})(?!s(?!\p{L})))+"
#: Words before a short number that make it someone's phone or account.
_OWNED = "account|acct|konto|compte|cuenta|phone|mobile|fax|tel|telefon|téléphone|teléfono"
#: Phone, card and account numbers. Dates, times, years, decimals, book numbers and lists of numbers have other forms.
NUMBERS = (
    r"\+\d{1,3}(?:[ .-]?\(\d{1,5}\))?(?:[ .-]?\d){6,12}",  # with a country code
    r"\((?!(?:19|20)\d\d\))\d{2,5}\)[ .-]?\d(?:[ .-]?\d){4,9}",  # with an area code in brackets
    r"\d{3}[.-]\d{3}[.-]\d{4}",
    r"\d{3}-\d{2}-\d{4}",
    r"[3-6]\d{3}[ -]\d{4}[ -]\d{4}[ -]\d{4}",  # a card's groups
    r"(?!(?:19|20)\d{12}(?!\d))\d{14,19}|4\d{12}",  # a card or account, not a date with its time
    rf"(?<=(?<!\p{{L}})(?i:{_OWNED})[^\p{{L}}\d]{{1,4}})\d(?:[ .-]?\d){{6,12}}",
)
#: What each kind looks like, in the order in which they are tried.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "ip": r"(?=\d)(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "iban": r"(?=[A-Z]{2}\d\d)(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\d])",
    "number": rf"(?=[\d+(])(?<![\p{{L}}\d])(?<!\d[.,])(?:{'|'.join(NUMBERS)})(?![.,]?\d|\p{{L}})",
    "name": rf"(?=[{_INITIALS}])(?<!\p{{L}})(?:{_TITLES})\.? {_WORD}(?: {_WORD})?",
}
ANY = "|".join(PATTERNS.values())

#: Draws of a number that keep its length.
SAME_LENGTH = 8
#: Given names by script and gender, and syllables for family names.
GIVEN = {
    ("latin", "male"): ("Adam", "Bruno", "Daniel", "Felix", "Hugo", "Leo", "Martin", "Oscar", "Paul", "Simon", "Thomas", "Victor"),
    ("latin", "female"): ("Anna", "Clara", "Diana", "Elena", "Helena", "Julia", "Laura", "Maria", "Nora", "Paula", "Sofia", "Vera"),
    ("cyrillic", "male"): ("Антон", "Борис", "Виктор", "Иван", "Олег", "Павел"),
    ("cyrillic", "female"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Ольга"),
}
SYLLABLES = {
    "latin": ("ba", "da", "fe", "ga", "ka", "le", "lo", "ma", "mi", "na", "no", "ra", "ri", "so", "ta", "ve"),
    "cyrillic": ("ба", "ве", "го", "да", "ка", "ле", "ло", "ма", "ми", "на", "но", "ра", "ри", "со", "та", "фе"),
}


def kind_of(value: Column) -> Column:
    """The first kind whose pattern is all of ``value``; a number may need the word before it."""
    kinds = [(name, F.regexp_like(value, F.lit(f"^(?:{pattern})$"))) for name, pattern in PATTERNS.items()]
    found = F.when(kinds[0][1], kinds[0][0])
    for name, fits in kinds[1:]:
        found = found.when(fits, name)
    return found.otherwise("number")


def title_of(value: Column) -> Column:
    """The title before a name, with the space after it."""
    return F.regexp_extract(value, rf"^((?:{_TITLES})\.? )", 1)


def person_of(value: Column) -> Column:
    """``f`` or ``m`` by the title, and the name without it."""
    title = title_of(value)
    gender = F.when(F.regexp_replace(title, "[. ]", "").isin(*FEMALE_TITLES), "f ").otherwise("m ")
    return F.concat(gender, F.substring(value, F.length(title) + 1, F.length(value)))


def full_names(values: Column) -> Column:
    """The people among the mentions of a text that have a given and a family name."""
    named = F.filter(values, lambda v: F.regexp_like(v, F.lit(f"^(?:{PATTERNS['name']})$")))
    return F.array_distinct(F.filter(F.transform(named, person_of), lambda p: F.size(F.split(p, " ")) > 2))


def entity_of(kind: Column, value: Column, people: Column) -> Column:
    """What mentions of the same person, address or number have in common; ``people`` are the full names of the text."""
    plain = F.upper(F.regexp_replace(value, r"[^\p{L}\p{N}]", ""))

    def full(person: Column) -> Column:
        gender, name = F.substring(person, 1, 2), F.substring(person, 3, F.length(person))
        family = F.filter(people, lambda p: p.startswith(gender) & p.endswith(F.concat(F.lit(" "), name)))
        given = F.filter(people, lambda p: p.startswith(F.concat(person, F.lit(" "))))
        return F.coalesce(F.get(family, F.lit(0)), F.get(given, F.lit(0)), person)

    return F.when(kind.isin("number", "iban"), plain).when(kind == "name", let(person_of(value), full)).otherwise(F.lower(value))


def _part(hashed: Column, i: int, size: int) -> Column:
    """The ``i``-th number below ``size`` drawn from a hexadecimal hash."""
    return F.conv(F.substring(hashed, 1 + 6 * i, 6), 16, 10).cast("long") % size


def _picked(choices: tuple[str, ...], at: Column) -> Column:
    return F.get(F.array(*map(F.lit, choices)), at.cast("int"))


def _name(person: Column, hashed: Column, draw: Column) -> Column:
    """A given and a family name; later draws have longer ones, so they never run out."""

    def in_script(script: str) -> Column:
        given = lambda gender: _picked(GIVEN[script, gender], _part(hashed, 0, len(GIVEN[script, gender])))
        syllable = lambda i: _picked(SYLLABLES[script], F.conv(F.substring(hashed, i, F.lit(1)), 16, 10))
        family = F.array_join(F.transform(F.sequence(F.lit(7), F.least(draw + 11, F.lit(64))), syllable), "")
        return F.concat(F.when(person.startswith("f "), given("female")).otherwise(given("male")), F.lit(" "), F.initcap(family))

    return F.when(person.rlike(r"\p{IsCyrillic}"), in_script("cyrillic")).otherwise(in_script("latin"))


def name_forms(person: Column, surrogate: Column) -> Column:
    """The full name, the family name and the given name of a person, each with its surrogate."""
    old, new = F.split(person, " "), F.split(surrogate, " ")
    form = lambda value, shown: F.struct(value.alias("value"), shown.alias("shown"))
    family = form(F.element_at(old, -1), F.get(new, F.lit(1)))
    both = form(F.concat_ws(" ", F.get(old, F.lit(1)), F.get(old, F.lit(2))), surrogate)
    return F.when(F.size(old) > 2, F.array(both, family, form(F.get(old, F.lit(1)), F.get(new, F.lit(0))))).otherwise(F.array(family))


def shown_for(forms: Column, value: Column) -> Column:
    return F.get(F.filter(forms, lambda f: f.value == value), F.lit(0)).shown


def surrogate_of(kind: Column, entity: Column, key: str, draw: Column) -> Column:
    """A keyed surrogate; each ``draw`` gives another. Numbers come without their format.

    Numbers grow with later draws, so they never run out either.
    """

    def drawn(hashed: Column) -> Column:
        letters = lambda start, n: F.translate(F.substring(hashed, start, n), "0123456789", "ghijkmnpqr")
        email = F.concat(letters(1, 12), F.lit("@"), letters(20, 8), F.lit(".example.com"))
        ip = F.concat_ws(".", *[(_part(hashed, i, 254) + 1).cast("string") for i in range(4)])
        digits = F.translate(hashed, "abcdef", "274961")
        chars = F.transform(F.split(entity, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(digits, i + 1, F.lit(1))).otherwise(c))
        more = F.substring(digits, F.length(entity) + 1, F.greatest(draw - SAME_LENGTH, F.lit(0)))
        return (
            F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "name", _name(entity, hashed, draw)).otherwise(F.concat(F.array_join(chars, ""), more))
        )

    return let(F.sha2(F.concat_ws("\n", F.lit(key), kind, entity, draw.cast("string")), 256), drawn)


def in_format(value: Column, plain: Column) -> Column:
    """``plain`` with the spaces and marks of ``value`` between its characters; what is longer follows."""
    step = lambda seen, c: F.when(
        c.rlike(r"[\p{L}\p{N}]"), F.struct((seen.at + 1).alias("at"), F.concat(seen.out, F.substring(plain, seen.at, F.lit(1))).alias("out"))
    ).otherwise(F.struct(seen.at.alias("at"), F.concat(seen.out, c).alias("out")))
    return F.aggregate(F.split(value, ""), F.struct(F.lit(1).alias("at"), F.lit("").alias("out")), step, lambda seen: F.concat(seen.out, F.substring(plain, seen.at, F.length(plain))))


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``entity`` and a ``surrogate`` that is no other entity's and no entity itself."""
    spark = entities.sparkSession
    save = lambda df: write_then_read(df, run_folder(spark, "surrogates"))
    # Family names stand alone in short forms, so they alone must differ.
    telling = lambda c: F.when(F.col("kind") == "name", F.element_at(F.split(c, " "), -1)).otherwise(F.col(c)).alias("telling")
    drawn = surrogate_of(F.col("kind"), F.col("entity"), key, F.col("draw")).alias("surrogate")
    found = save(entities.select("kind", "entity", F.lit(0).alias("draw")).select("*", drawn))
    while True:
        first = found.groupBy("kind", telling("surrogate")).agg(F.min(F.struct("draw", "entity")).alias("first"), F.count(F.lit(1)).alias("n"))
        real = found.select("kind", telling("entity"), F.lit(True).alias("real")).distinct()
        clashes = first.join(real, ["kind", "telling"], "left").where("n > 1 OR real").select("kind", "telling", "first", "real")
        checked = found.withColumn("telling", telling("surrogate")).join(clashes, ["kind", "telling"], "left")
        again = F.coalesce(F.col("real") | (F.col("first.entity") != F.col("entity")), F.lit(False))
        checked = checked.select("kind", "entity", (F.col("draw") + again.cast("int")).alias("draw"), again.alias("again"))
        if checked.where("again").isEmpty():
            return found.select("kind", "entity", "surrogate")
        found = save(checked.select("kind", "entity", "draw").select("*", drawn))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``text`` free of personal data and ``n_replaced`` mentions.

    ``key`` decides the surrogates; keep it secret and the same to get the same
    ones. Texts without personal data, empty and null ones come back unchanged,
    and repeated rows stay.
    """
    text = F.col(text_col)
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"))
    likely = text.rlike("[@0-9]") | text.rlike(PATTERNS["name"])  # cheap, and every kind has one of these
    personal = F.coalesce(likely & text.rlike(ANY), F.lit(False))
    clean = rows.where(~personal).select("row", "text", F.lit(0).cast("long").alias("n_replaced"))
    rows = rows.where(personal).withColumn("text_key", F.md5("text"))

    values = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    found = rows.select("text_key", F.explode(F.array(values)).alias("values"))
    mentions = found.select("text_key", full_names(F.col("values")).alias("people"), F.posexplode("values").alias("at", "value"))
    mentions = mentions.distinct().withColumn("kind", kind_of(F.col("value")))
    mentions = mentions.withColumn("entity", entity_of(F.col("kind"), F.col("value"), F.col("people"))).drop("people")
    mentions = write_then_read(mentions, run_folder(docs.sparkSession, "surrogates"))
    surrogates = draw_surrogates(mentions.select("kind", "entity").distinct(), key)

    value, named = F.col("value"), F.col("kind") == "name"
    forms = F.when(named, name_forms(F.col("entity"), F.col("surrogate")))
    new = mentions.join(surrogates, ["kind", "entity"]).withColumn("forms", forms)
    title = title_of(value)
    name = F.concat(title, shown_for(F.col("forms"), F.substring(value, F.length(title) + 1, F.length(value))))
    shown = F.when(named, name).when(F.col("kind").isin("number", "iban"), in_format(value, F.col("surrogate")))
    new = new.select("text_key", F.struct("at", F.coalesce(shown, F.col("surrogate")).alias("shown"), "forms").alias("new"))
    new = new.groupBy("text_key").agg(F.array_sort(F.collect_list("new")).alias("new"))
    new = new.select("text_key", "new.shown", F.array_distinct(F.flatten(F.array_compact(F.col("new.forms")))).alias("forms"))

    # Between the mentions, names of the people found are replaced as well; longer forms come first.
    either = F.array_join(F.sort_array(F.array_distinct(F.col("forms.value")), asc=False), "|")
    untitled = F.when(F.size("forms") > 0, F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), either, F.lit(r")(?![\p{L}\p{N}])")))
    rows = rows.join(new.withColumn("untitled", untitled), "text_key")

    def without_names(gap: Column) -> Column:
        names = F.transform(F.regexp_extract_all(gap, F.col("untitled"), F.lit(0)), lambda v: shown_for(F.col("forms"), v))
        parts = F.zip_with(F.split(gap, F.col("untitled"), -1), names, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
        return F.struct(F.array_join(parts, "").alias("text"), F.size(names).alias("n"))

    unchanged = lambda gap: F.struct(gap.alias("text"), F.lit(0).alias("n"))
    gaps = F.split("text", ANY, -1)
    gaps = F.when(F.col("untitled").isNull(), F.transform(gaps, unchanged)).otherwise(F.transform(gaps, without_names))
    rows = rows.select("row", "shown", F.explode(F.array(gaps)).alias("gaps"))
    text = F.array_join(F.zip_with("gaps.text", "shown", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    n_replaced = F.aggregate("gaps.n", F.size("shown"), lambda n, more: n + more)
    return clean.union(rows.select("row", text.alias("text"), n_replaced.cast("long").alias("n_replaced")))
