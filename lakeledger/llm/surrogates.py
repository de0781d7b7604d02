"""Personal data replaced by surrogates of the same kind, with DataFrame functions only.

Detected e-mail addresses, numbers, network addresses, secrets and titled
names get replacements derived from a key.  A surrogate keeps the kind and
format of what it replaces; names keep gender and script.  The same person or
number gets the same surrogate in every document, however it is punctuated,
and different ones get different surrogates: each proposal is checked against
all others and against the real values, and proposals that clash are renewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.sources.lakehouse import settle

FEMALE_TITLES = "Mrs|Ms|Miss|Mme|Mlle|Madame|Frau|Señora|Sra|Госпожа|г-жа|Κυρία|κα"
MALE_TITLES = "Mr|Monsieur|Herr|Señor|Sr|Господин|г-н|Κύριος|κ"
#: Titles that leave the gender open.
NEUTRAL_TITLES = "Dr|Prof|Professor|Professeur|Доктор|Профессор|Δρ"
TITLES = f"{FEMALE_TITLES}|{MALE_TITLES}|{NEUTRAL_TITLES}"
SECRET_NAMES = "token|secret|password|passwd|api[_-]?key|access[_-]?key"

#: Repeated groups are possessive: the pattern engine would need more stack for each label of a long domain.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+)++"
#: McDonald, Anne-Marie, O'Brien; not the ending of "Smith's".
NAME_WORD = r"\p{Lu}(?:[\p{L}\p{M}]++(?:['’-]\p{Lu}[\p{L}\p{M}]++)*+|(?:['’-]\p{Lu}[\p{L}\p{M}]++)++)"
NAME = rf"(?<!\p{{L}})(?:{TITLES})\.? {NAME_WORD}(?: {NAME_WORD}){{0,2}}"
SECRET = rf"(?<![A-Za-z])(?i:{SECRET_NAMES})\s{{0,3}}[=:]\s{{0,3}}\"?[^\s\"]{{6,}}+"
HEX_SECRET = r"(?<![A-Za-z0-9])[0-9a-fA-F]{32,}+(?![A-Za-z0-9])"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ADDRESS = rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\d|\.\d)"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
#: International and national telephone numbers, social security numbers, and card numbers.
NUMBER = (
    r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d-])\d{3}[.-]\d{2,3}[.-]\d{4}(?![\d-])"
    r"|(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
)
ENTITY = "|".join((EMAIL, SECRET, HEX_SECRET, ADDRESS, NUMBER, ACCOUNT, NAME))

#: A word that may name a person mentioned without a title.
MENTION = rf"(?<![\p{{L}}\p{{M}}]){NAME_WORD}"

#: Given names by script and gender, and syllables of surnames by script.
GIVEN = {
    ("latin", "f"): "Anna Clara Elena Emma Eva Ida Julia Laura Lea Lina Maria Nina Nora Paula Sara Vera",
    ("latin", "m"): "Adam Anton David Emil Felix Hugo Jonas Karl Leo Lukas Max Oskar Paul Simon Tom Viktor",
    ("cyrillic", "f"): "Анна Вера Галина Дарья Елена Жанна Зоя Инна Ирина Лариса Мария Нина Ольга Раиса Софья Юлия",
    ("cyrillic", "m"): "Антон Борис Вадим Глеб Денис Егор Иван Игорь Кирилл Лев Максим Олег Павел Роман Семён Юрий",
    ("greek", "f"): "Άννα Βάσω Γεωργία Δήμητρα Ειρήνη Ελένη Ζωή Ιωάννα Κατερίνα Μαρία Νίκη Όλγα Ρένα Σοφία Φωτεινή Χριστίνα",
    ("greek", "m"): "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Ηλίας Θωμάς Κώστας Λουκάς Μιχάλης Νίκος Παύλος Πέτρος Σπύρος Στέφανος Χρήστος",
}
# Where the title leaves the gender open, names of both.
GIVEN |= {
    (script, "n"): " ".join(GIVEN[script, "f"].split()[::2] + GIVEN[script, "m"].split()[::2])
    for script in ("latin", "cyrillic", "greek")
}
SYLLABLES = {
    "latin": "ba do fe ga ki lo mar nel por ran sel tam ul ver wes zan",
    "cyrillic": "ба во гар дел жи зан кор лу мар нел по ран сев там ур чер",
    "greek": "βα γκο δελ ζαν θε κορ λου μαρ νελ πο ραν σε ταμ φι χαρ ψε",
}


def _matches(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))


def _signs(text: Column) -> Column:
    """The digits and letters of a number, without what punctuates it."""
    return F.regexp_replace(text, "[^A-Za-z0-9]", "")


def _name_words(match: Column) -> Column:
    """The words of a titled name behind the title."""
    words = F.split(match, " ")
    return F.slice(words, 2, F.size(words) - 1)


def _kind(match: Column) -> Column:
    titled = match.rlike(rf"^(?:{TITLES})\.? ")
    return (
        F.when(titled, "name")
        .when(match.rlike(rf"^(?i:{SECRET_NAMES})\s*[=:]") | match.rlike("^[0-9a-fA-F]{32,}$"), "secret")
        .when(match.contains("@"), "email")
        .when(match.rlike(rf"^{ADDRESS}$"), "address")
        .when(match.rlike("^[A-Z]"), "account")
        .otherwise("number")
    )


def _secret_value(match: Column) -> Column:
    return F.regexp_replace(match, rf"^(?i:{SECRET_NAMES})\s*[=:]\s*\"?", "")


def _name_kind(match: Column, position: Column) -> Column:
    """``given`` with script and gender, or ``surname`` with script, of a word behind the title."""
    script = F.when(match.rlike(r"[\x{400}-\x{4FF}]$"), "cyrillic").when(match.rlike(r"[\x{370}-\x{3FF}]$"), "greek").otherwise("latin")
    gender = F.when(match.rlike(rf"^(?:{FEMALE_TITLES})\.? "), "f").when(match.rlike(rf"^(?:{MALE_TITLES})\.? "), "m").otherwise("n")
    last = position == F.size(_name_words(match)) - 1
    return F.when(last, F.concat_ws(".", F.lit("surname"), script)).otherwise(
        F.concat_ws(".", F.lit("given"), script, gender)
    )


def _parts(match: Column) -> Column:
    """``kind:value`` of what a match refers to, the same for each way to write it; several for a name."""
    kind = _kind(match)
    value = (
        F.when(kind == "email", F.lower(match))
        .when(kind == "secret", _secret_value(match))
        .when(kind == "address", match)
        .otherwise(_signs(match))
    )
    names = F.transform(_name_words(match), lambda w, i: F.concat_ws(":", _name_kind(match, i), w))
    return F.when(kind == "name", names).otherwise(F.array(F.concat_ws(":", kind, value)))


def _picked(words: str, seed: Column, count: Column, joint: str) -> Column:
    """``count`` of sixteen words, chosen by the hexadecimal digits of the seed."""
    pool = F.split(F.lit(words), " ")
    number = lambda i: F.conv(F.substr(seed, i, F.lit(1)), 16, 10).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: F.get(pool, number(i))), joint)


def _redrawn(value: Column, seed: Column) -> Column:
    """Each digit and letter replaced by another drawn one of its class; other characters stay."""

    def drawn(c: Column, i: Column) -> Column:
        h = F.substr(seed, i % 64 + 1, F.lit(1))
        letter = F.translate(h, "0123456789abcdef", "abcdefabcdefabcd")
        return (
            F.when(c.rlike("[0-9]"), F.translate(h, "abcdef", "012345"))
            .when(c.rlike("[a-z]"), letter)
            .when(c.rlike("[A-Z]"), F.upper(letter))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), drawn), "")


def _proposal(part: Column, attempt: Column, key: str) -> Column:
    """A surrogate for ``kind:value``; where the format allows it, each further attempt draws from a larger supply."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), part, attempt.cast("string")), 256)
    kind, value = F.substring_index(part, ":", 1), F.regexp_replace(part, "^[^:]*:", "")
    octet = lambda i: (F.conv(F.substring(seed, i, 4), 16, 10).cast("int") % 254 + 1).cast("string")
    more = F.substr(F.translate(seed, "0123456789", "ghijklmnop"), F.lit(40), attempt + 4)
    domain = F.concat(F.lit("@example."), F.element_at(F.split(value, r"\."), -1))
    found = (
        F.when(kind == "email", F.concat(_redrawn(F.substring_index(value, "@", 1), seed), more, domain))
        .when(kind == "address", F.concat_ws(".", octet(1), octet(5), octet(9), octet(13)))
        .when(kind == "account", F.concat(F.substring(value, 1, 2), _redrawn(F.substr(value, F.lit(3)), seed)))
    )
    for script, syllables in SYLLABLES.items():
        found = found.when(kind == f"surname.{script}", F.initcap(_picked(syllables, seed, attempt + 3, "")))
        for gender in "fmn":
            names = _picked(GIVEN[script, gender], seed, attempt + 1, "-")
            found = found.when(kind == f"given.{script}.{gender}", names)
    return F.concat_ws(":", kind, found.otherwise(_redrawn(value, seed)))


def surrogate_map(parts: DataFrame, key: str) -> DataFrame:
    """``part, surrogate`` for each distinct ``part``: no two share a surrogate, and none is a real value."""
    real = settle(parts.select("part").distinct(), "entities")
    waiting = real.withColumn("attempt", F.lit(0))
    assigned = None
    while True:
        proposed = waiting.withColumn("surrogate", _proposal(F.col("part"), F.col("attempt"), key))
        claims = proposed.select("surrogate", "part", F.lit(1).alias("rank"))
        held = real.select(F.col("part").alias("surrogate"), F.lit("").alias("part"), F.lit(0).alias("rank"))
        if assigned is not None:
            held = held.unionByName(assigned.select("surrogate", "part", F.lit(0).alias("rank")))
        winners = (
            claims.unionByName(held)
            .groupBy("surrogate")
            .agg(F.min(F.struct("rank", "part")).alias("first"))
            .select("surrogate", F.col("first.part").alias("winner"), (F.col("first.rank") == 1).alias("free"))
        )
        judged = settle(
            proposed.join(winners, "surrogate").withColumn("won", F.col("free") & (F.col("winner") == F.col("part"))),
            "surrogates",
        )
        won = judged.filter("won").select("part", "surrogate")
        assigned = won if assigned is None else assigned.unionByName(won)
        waiting = judged.filter(~F.col("won")).select("part", (F.col("attempt") + 1).alias("attempt"))
        if waiting.isEmpty():
            return assigned


def _written(match: Column, surrogates: Column) -> Column:
    """A match with its surrogates in the match's own format."""
    of = lambda part: F.regexp_replace(F.element_at(surrogates, part), "^[^:]*:", "")
    kind, parts = _kind(match), _parts(match)
    new = of(parts[0])
    refilled = F.array_join(
        F.transform(
            F.split(match, ""),
            lambda c, i: F.when(
                c.rlike("[A-Za-z0-9]"), F.substr(new, F.length(_signs(F.substr(match, F.lit(1), i + 1))), F.lit(1))
            ).otherwise(c),
        ),
        "",
    )
    return (
        F.when(kind == "name", F.concat_ws(" ", F.substring_index(match, " ", 1), F.array_join(F.transform(parts, of), " ")))
        .when(kind == "secret", F.concat(F.left(match, F.length(match) - F.length(_secret_value(match))), new))
        .when(kind.isin("number", "account"), refilled)
        .when((kind == "email") & (match == F.upper(match)), F.upper(new))
        .otherwise(new)
    )


def _mentioned(word: Column, surrogates: Column) -> Column:
    """The surrogate of a word that is part of a titled name elsewhere in the document, else null."""
    kinds = [f"surname.{script}" for script in SYLLABLES] + [f"given.{script}.{gender}" for script, gender in GIVEN]
    found = F.coalesce(*(F.element_at(surrogates, F.concat(F.lit(f"{kind}:"), word)) for kind in kinds))
    return F.regexp_replace(found, "^[^:]*:", "")


def _mentions(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(MENTION), F.lit(0))


def _without_mentions(text: Column, surrogates: Column) -> Column:
    """A text between matches, with the names of people who have a title elsewhere replaced."""
    pieces = F.arrays_zip(F.split(text, MENTION, -1).alias("gap"), _mentions(text).alias("word"))
    return F.array_join(
        F.transform(pieces, lambda x: F.concat(x["gap"], F.coalesce(_mentioned(x["word"], surrogates), x["word"], F.lit("")))),
        "",
    )


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """The documents with personal data replaced, and ``replaced``, the number of replacements.

    Where a name has a title once, its words are replaced in the whole document.
    All columns stay; one named ``replaced`` is overwritten.  Null and empty
    texts are returned as they are.  The same key gives the same surrogates.
    """
    row = F.xxhash64("doc_id", "text")
    found = docs.select(row.alias("row"), F.explode(F.array_distinct(_matches(F.col("text")))).alias("match"))
    parts = settle(found.select("row", F.explode(_parts(F.col("match"))).alias("part")).distinct(), "entity-places")
    surrogates = (
        parts.join(surrogate_map(parts, key), "part")
        .groupBy(F.col("row").alias("__row"))
        .agg(F.map_from_entries(F.collect_list(F.struct("part", "surrogate"))).alias("__surrogates"))
    )
    text, known = F.col("text"), F.col("__surrogates")
    between = F.split(text, ENTITY, -1)
    named = F.exists(F.map_keys(known), lambda part: part.rlike("^(?:surname|given)[.]"))
    mentions = F.filter(F.flatten(F.transform(between, _mentions)), lambda w: _mentioned(w, known).isNotNull())
    rebuilt = F.transform(
        F.arrays_zip(between.alias("gap"), _matches(text).alias("match")),
        lambda x: F.concat(
            F.when(named, _without_mentions(x["gap"], known)).otherwise(x["gap"]),
            F.when(x["match"].isNotNull(), _written(x["match"], known)).otherwise(""),
        ),
    )
    return (
        docs.withColumn("__row", row)
        .join(surrogates, "__row", "left")
        .withColumn("replaced", F.when(known.isNull(), 0).otherwise(F.size(between) - 1 + F.when(named, F.size(mentions)).otherwise(0)))
        .withColumn("text", F.when(known.isNull(), text).otherwise(F.array_join(rebuilt, "")))
        .drop("__row", "__surrogates")
    )
