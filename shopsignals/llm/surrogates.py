"""Replace personal data and secrets in texts with made-up stand-ins.

E-mail addresses, telephone, card and social-security numbers, IP addresses,
keys, and names after a title are found by pattern. Each gets a stand-in of its
own kind, drawn with a secret key: digits stay digits in the same grouping,
names keep gender, script and case. The same entity gets the same stand-in
everywhere, in whatever form it is written. Stand-ins that meet another one or
a real entity are drawn again, so different entities stay different; where too
many numbers share a form, some stand-ins get more digits.

Each word of a name has a stand-in of its own, so "Mr. John Smith" and
"Mr. Smith" share a surname. Names found after a title are also replaced where
the same text mentions them without one.

Texts are cut at the entities and put together again around the stand-ins. All
of it is Spark expressions; only texts with entities are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.storage import staged

FEMALE_TITLES = ("Mrs", "Ms", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "κυρία")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "господин", "κύριος")
_TITLES = "|".join(sorted(FEMALE_TITLES + MALE_TITLES, key=len, reverse=True))

#: A capitalised word without a possessive "'s", or an initial before another one.
_NAME_WORD = r"\p{Lu}(?:(?:[\p{L}-]|'(?!s(?!\p{L})))++|\.(?= \p{Lu}))"
_PLAIN_NAME = rf"(?<!\p{{L}}){_NAME_WORD}"

#: Kinds of entities by pattern. The first that fits counts. Possessive runs after a check of the character before keep long texts linear.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.)+[\p{L}\p{N}-]*[\p{L}\p{N}]",
    "secret": r"(?<![\p{L}\p{N}_])(?:[0-9a-fA-F]{32,}+|(?:AKIA|ghp_|sk-)[A-Za-z0-9]{16,}+)(?![\p{L}\p{N}_])",
    "phone": r"(?<![\p{L}\p{N}])\+(?=(?:[ .()-]{0,2}\d){8})[1-9]\d{0,2}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)|(?<![\p{L}\p{N}])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "card": r"(?<![\d])\d(?:[ -]?\d){12,18}(?![\d])",
    "name": rf"(?<!\p{{L}})(?:{_TITLES})\.?(?: {_NAME_WORD})++",
}
#: Entities start a word or with a digit, so positions inside words are passed over at once.
ANY_ENTITY = r"(?:(?<![\p{L}\p{N}])|(?=\d))(?:" + "|".join(PATTERNS.values()) + ")"
_SYLLABLES = {
    "latin": "ba be lo du ka mi no ra sa to ve wi li mo na ru".split(),
    "cyrillic": "ба бе ло ду ка ми но ра са то ве ви ли мо на ру".split(),
    "greek": "βα βε λο δυ κα μι νο ρα σα το φε φι λι μο να ρυ".split(),
}
#: How given names of women and men end, by first syllable of the alphabet.
_ENDINGS = {"ba": ("na", "ro"), "ба": ("на", "ро"), "βα": ("να", "ρος")}
#: Draws for a number before its stand-ins get longer than the number.
_DRAWS = 8


def _kind() -> Column:
    found = F.lit(None).cast("string")
    for kind, pattern in reversed(PATTERNS.items()):
        found = F.when(F.col("entity").rlike(rf"^(?:{pattern})$"), F.lit(kind)).otherwise(found)
    return found


def _digits(value: Column | str) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _hash(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that can't be told without the key."""
    inner = F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)
    return F.sha2(F.concat(F.lit(key), inner), 256)


def _word(digest: Column, first: int, syllables: Column | int) -> Column:
    """A pronounceable word in the entity's script: a syllable for each hexadecimal digit."""
    picked = F.transform(
        F.split(F.substr(digest, F.lit(first), F.lit(syllables) if isinstance(syllables, int) else syllables), ""),
        lambda d: F.element_at("alphabet", F.conv(d, 16, 10).cast("int") + 1),
    )
    return F.array_join(picked, "")


def _filled(shape: str, digits: Column) -> Column:
    """``shape`` with its digits replaced. Digits that have no place in it are put at its end."""
    n = F.length(_digits(shape))
    parts = F.zip_with(F.split(shape, r"\d", -1), F.split(F.substr(digits, F.lit(1), n), ""), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.concat(F.array_join(parts, ""), F.substr(digits, n + 1))


def _stand_in(key: str, attempt: int) -> Column:
    """The stand-in of ``canonical``, in canonical form. Later attempts draw from more values where the form allows."""
    digest = _hash(key, F.col("kind"), F.col("canonical"), F.lit(str(attempt)))
    digits = F.translate(F.concat(digest, F.reverse(digest)), "abcdef", "493827")
    octets = F.concat_ws(".", *(F.conv(F.substring(digest, 1 + 2 * k, 2), 16, 10) for k in range(4)))
    ending = F.lit("")
    for first, (woman, man) in _ENDINGS.items():
        ending = F.when(F.col("alphabet")[0] == first, F.when(F.col("female"), woman).otherwise(man)).otherwise(ending)
    return (
        F.when(F.col("kind") == "email", F.concat(_word(digest, 1, 3 + attempt), F.lit("."), F.substring(digits, 20, 3 + attempt), F.lit("@"), _word(digest, 40, 3), F.lit(".example.org")))
        .when(F.col("kind") == "secret", F.substr(F.repeat(digest, F.ceil(F.length("canonical") / 64).cast("int")), F.lit(1), F.length("canonical")))
        .when(F.col("kind") == "ip", octets)
        .when(F.col("kind") == "name", F.when(F.col("given"), F.concat(_word(digest, 1, 3 + attempt), ending)).otherwise(_word(digest, 1, 4 + attempt)))
        .when(F.col("kind") == "phone", F.concat(F.substring("canonical", 1, 1), F.substring(digits, 1, 40)))
        .when(F.col("kind") == "card", F.concat(F.substring("canonical", 1, 1), F.substring(digits, 1, 40)))
        .otherwise(F.substring(digits, 1, 40))
    ).substr(F.lit(1), F.when(F.col("kind").isin("phone", "card", "ssn"), F.length("canonical") + max(0, attempt - _DRAWS)).otherwise(1000))


def _described(entities: DataFrame) -> DataFrame:
    """``entity`` with its kind and what makes two entities the same. A name has a row for each word after the title."""
    words = F.split(F.col("entity"), " ")
    parts = F.when(F.col("kind") == "name", F.slice(words, 2, F.size(words) - 1)).otherwise(F.array("entity"))
    pools = {k: F.array(*map(F.lit, v)) for k, v in _SYLLABLES.items()}
    alphabet = pools["latin"]
    for script in ("cyrillic", "greek"):
        alphabet = F.when((F.col("kind") == "name") & F.col("part").rlike(rf"\p{{Is{script.title()}}}"), pools[script]).otherwise(alphabet)
    return entities.withColumn("kind", _kind()).select("*", F.posexplode(parts).alias("position", "part")).select(
        "entity",
        "kind",
        "position",
        "part",
        F.when(F.col("kind").isin("phone", "card", "ssn"), _digits("entity"))
        .when(F.col("kind") == "name", F.lower("part"))
        .when(F.col("kind") == "ip", F.col("entity"))
        .otherwise(F.lower("entity"))
        .alias("canonical"),
        ((F.col("kind") == "name") & F.regexp_replace(words[0], r"\.", "").isin(*FEMALE_TITLES)).alias("female"),
        ((F.col("kind") == "name") & (F.col("position") < F.size(words) - 2)).alias("given"),
        alphabet.alias("alphabet"),
    )


def _cased(word: Column, stand_in: Column) -> Column:
    """A name's stand-in in capitals if the word is."""
    return F.when((F.length(word) > 1) & (F.upper(word) == word), F.upper(stand_in)).otherwise(F.initcap(stand_in))


def _without_names(gap: Column) -> Column:
    """Text between entities with the words in ``names`` replaced."""
    new = lambda before, word: F.concat(before, F.coalesce(_cased(word, F.col("names")[F.lower(word)]), word, F.lit("")))
    return F.array_join(F.zip_with(F.split(gap, _PLAIN_NAME, -1), F.regexp_extract_all(gap, F.lit(_PLAIN_NAME), 0), new), "")


def draw_stand_ins(entities: DataFrame, key: str) -> DataFrame:
    """A different stand-in for each different entity: ``entity``, ``kind``, ``replacement``, and ``names`` with that of each word of a name."""
    described = staged(_described(entities), "surrogate-entities")
    pending = described.groupBy("kind", "canonical").agg(F.bool_or("female").alias("female"), F.bool_or("given").alias("given"), F.min("alphabet").alias("alphabet"))
    pending = real = staged(pending, "surrogate-pending")
    drawn, attempt = None, 0
    while True:
        tried = pending.withColumn("stand_in", _stand_in(key, attempt))
        first = tried.groupBy("kind", "stand_in").agg(F.min("canonical").alias("canonical"))
        good = first.join(real.select("kind", F.lower("canonical").alias("stand_in")), ["kind", "stand_in"], "left_anti")
        if drawn is not None:
            good = good.join(drawn.select("kind", "stand_in"), ["kind", "stand_in"], "left_anti").unionByName(drawn)
        drawn = staged(good, "surrogate-drawn")
        pending = staged(pending.join(drawn, ["kind", "canonical"], "left_anti"), "surrogate-pending")
        if pending.isEmpty():
            break
        attempt += 1
    formed = F.when(F.col("kind").isin("phone", "card", "ssn"), _filled("entity", F.col("stand_in"))).otherwise(F.col("stand_in"))
    capitals = (F.upper("entity") == F.col("entity")) & (F.lower("entity") != F.col("entity"))
    each = described.join(drawn, ["kind", "canonical"])
    no_names = F.array().cast("array<struct<word:string,stand_in:string>>")
    others = each.where("kind <> 'name'").select("entity", "kind", F.when(capitals, F.upper(formed)).otherwise(formed).alias("replacement"), no_names.alias("names"))
    words = F.array_sort(F.collect_list(F.struct("position", _cased(F.col("part"), F.col("stand_in")).alias("new"))))
    names = each.where("kind = 'name'").groupBy("entity", "kind").agg(
        F.array_join(words["new"], " ").alias("_new"), F.collect_set(F.struct(F.col("canonical").alias("word"), "stand_in")).alias("names")
    )
    return others.unionByName(names.select("entity", "kind", F.concat_ws(" ", F.split("entity", " ")[0], "_new").alias("replacement"), "names"))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """All document rows with entities in ``text`` replaced, and their number as last column ``n_replaced``.

    Everything else in a text stays as it is, and so do the other columns.
    NULL and empty texts stay; repeated rows get equal texts. A column named
    ``n_replaced`` is replaced.
    """
    own = [c for c in documents.columns if c.lower() != "n_replaced"]
    found = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in own)).alias("row"), F.regexp_extract_all("text", F.lit(ANY_ENTITY), 0).alias("entities")
    )
    # Equal texts hold equal entities: one entry for each text and entity.
    text_key = F.md5("row.text").alias("text_key")
    held = staged(
        found.where(F.size("entities") > 0).select(text_key, F.explode(F.array_distinct("entities")).alias("entity")).distinct(), "surrogate-held"
    )
    stand_ins = staged(draw_stand_ins(held.select("entity").distinct(), key), "surrogate-replacements")
    per_text = held.join(stand_ins, "entity").groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "replacement"))).alias("replacements"),
        F.map_from_entries(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names"),
    )
    between = F.split("row.text", ANY_ENTITY, -1)
    named = F.size("names") > 0
    gaps = F.when(named, F.transform(between, _without_names)).otherwise(between)
    known = lambda gap: F.size(F.filter(F.regexp_extract_all(gap, F.lit(_PLAIN_NAME), 0), lambda word: F.col("names")[F.lower(word)].isNotNull()))
    plain = F.when(named, F.aggregate(between, F.lit(0), lambda n, gap: n + known(gap))).otherwise(0)
    new = F.array_join(F.zip_with(gaps, "entities", lambda gap, e: F.concat(gap, F.coalesce(F.col("replacements")[e], F.lit("")))), "")
    columns = [F.col(f"row.`{c}`") if c.lower() != "text" else F.col("_new").alias(c) for c in own]
    changed = (
        found.where(F.size("entities") > 0)
        .withColumn("text_key", text_key)
        .join(per_text, "text_key")
        .withColumn("_new", new)
        .select(*columns, (F.size("entities") + plain).alias("n_replaced"))
    )
    same = found.where(F.coalesce(F.size("entities"), F.lit(0)) <= 0).select("row.*", F.lit(0).alias("n_replaced"))
    return same.unionByName(changed)
