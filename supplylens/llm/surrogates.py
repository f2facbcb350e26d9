"""Replacement of personal data and secrets by invented values of the same kind and form.

A secret key decides every replacement, so the same value gets the same replacement in all
documents, and nobody without the key can tell which. Two values never share one, and none is
a value that the corpus itself holds, unless it leaves no others of that form. All of it is built from Spark's own functions.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.storage import stored

#: Titles that announce a person's name, by the gender that they tell.
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Sra|госпожа"

EMAIL = r"[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Four numbers with dots, but not those of a version or a chapter.
ADDRESS = rf"(?<![\w.])(?<!(?i:version|release|build|section|chapter)[ :]{{1,2}}){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.\d)"
SECRET = r"(?<![A-Za-z0-9])(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z0-9]{16,}"
#: Phone numbers: with a country code, with the area code in brackets, in groups of three, three
#: and four, or of any form after a word that announces them.
PHONE = "|".join(
    [
        r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        r"(?:\d{1,3}[ .-])?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}",
        r"(?:\d{1,3}[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}",
        r"(?<=(?i:phone|mobile|call|fax|tel|telefon|téléphone|teléfono)[.:]{0,2} )\d(?:[ .-]?\d){6,12}",
    ]
)
#: Payment cards and social security numbers.
CARD = r"\d{4}(?:[ -]?\d{4}){3}|\d{3}-\d{2}-\d{4}"
NUMBER = rf"(?<![\w.])(?:{CARD}|{PHONE})(?!\w|[.-]\d)"
#: One part of a name, without a possessive 's.
PART = r"\p{Lu}(?:\p{L}|['’-](?=\p{L})(?!s(?!\p{L})))+"
NAME = rf"(?<!\p{{L}})(?:{MALE_TITLES}|{FEMALE_TITLES})\.? {PART}(?: {PART})?"
#: Capitalised words in a row, among which a name may come again without its title.
CAPITALISED = rf"(?<!\p{{L}}){PART}(?: {PART})*"
ENTITY = "|".join([EMAIL, ADDRESS, SECRET, NUMBER, NAME])

#: Syllables of invented names, sixteen for each script.
LATIN = ["ba", "de", "fi", "go", "ha", "je", "ki", "lo", "ma", "ne", "pi", "ro", "sa", "te", "vi", "zo"]
CYRILLIC = ["ба", "де", "фи", "го", "ха", "же", "ки", "ло", "ма", "не", "пи", "ро", "са", "те", "ви", "зо"]


def kind_of(entity: Column) -> Column:
    """email, address, male, female, number or secret."""
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "address")
        .when(entity.rlike(rf"^(?:{MALE_TITLES})\.? "), "male")
        .when(entity.rlike(rf"^(?:{FEMALE_TITLES})\.? "), "female")
        .when(entity.rlike(r"^[+(\d][\d+() .-]*$"), "number")
        .otherwise("secret")
    )


def canonical(entity: Column, kind: Column) -> Column:
    """The value without what may differ between mentions: case, a name's title, a number's punctuation."""
    return (
        F.when(kind.isin("male", "female"), F.lower(F.regexp_replace(entity, r"^\S+ ", "")))
        .when(kind == "number", F.regexp_replace(entity, r"\D", ""))
        .when(kind == "secret", entity)
        .otherwise(F.lower(entity))
    )


def invented(value: Column, kind: Column, attempt: Column, key: str) -> Column:
    """A canonical replacement for a canonical value; another one for each attempt.

    Names get a syllable more with each attempt, so there are enough for any number of people.
    """
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, attempt.cast("string"), value), 512)

    def drawn(i: Column) -> Column:
        """A number from 0 to 65,535 for position ``i``."""
        return F.conv(F.substring(digest, F.pmod(i, F.lit(31)) * 4 + 1 + F.pmod(F.floor(i / 31), F.lit(4)).cast("int"), F.lit(4)), 16, 10).cast("int")

    def pick(alphabet: str, i: Column) -> Column:
        return F.substring(F.lit(alphabet), F.pmod(drawn(i), F.lit(len(alphabet))) + 1, F.lit(1))

    hexadecimal = value.rlike("^[0-9a-f]+$")
    alike = F.array_join(
        F.transform(
            F.split(value, ""),
            lambda c, i: F.when((c == "0") & (i == 0), "0")
            .when(c.between("0", "9"), F.when(i == 0, pick("123456789", i)).otherwise(pick("0123456789", i)))
            .when(c.between("a", "z"), F.when(hexadecimal, pick("abcdef", i)).otherwise(pick("abcdefghijklmnopqrstuvwxyz", i)))
            .when(c.between("A", "Z"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
            .otherwise(c),
        ),
        "",
    )
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (F.pmod(drawn(i), F.lit(254)) + 1).cast("string")), ".")

    def name(syllables: list[str], male: str, female: str) -> Column:
        parts = F.array(*map(F.lit, syllables))
        ending = F.when(kind == "male", male).otherwise(female)
        return F.array_join(
            F.transform(
                F.split(value, " "),
                lambda w, i: F.concat(
                    F.array_join(F.transform(F.sequence(F.lit(0), attempt + 3), lambda k: F.get(parts, F.pmod(drawn(i * (attempt + 4) + k), F.lit(16)))), ""),
                    ending,
                ),
            ),
            " ",
        )

    # Mail goes to a domain that is reserved for examples, under a host name of the hash.
    mail = F.concat(F.regexp_extract(alike, "^[^@]+", 0), F.lit("@"), F.substring(digest, 120, 8), F.lit(".example.org"))
    return (
        F.when(kind == "email", mail)
        .when(kind == "address", octets)
        .when(kind.isin("male", "female"), F.when(value.rlike(r"\p{IsCyrillic}"), name(CYRILLIC, "н", "на")).otherwise(name(LATIN, "n", "na")))
        .otherwise(alike)
    )


def written_like(entity: Column, kind: Column, replacement: Column) -> Column:
    """The canonical replacement with the capitals or punctuation of one mention."""
    digits = F.array_join(
        F.transform(
            F.split(entity, ""),
            lambda c, i: F.when(
                c.between("0", "9"),
                F.substring(replacement, F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), r"\D", "")), F.lit(1)),
            ).otherwise(c),
        ),
        "",
    )
    return (
        F.when(kind == "number", digits)
        .when(kind.isin("male", "female"), F.initcap(replacement))
        .otherwise(replacement)
    )


def exchanged(drawn: DataFrame, used_up: DataFrame, key: str) -> DataFrame:
    """``drawn``, where the values of each form in ``used_up`` replace each other, with attempt -1.

    In an order that only the key tells, each takes the next one's value and the last the first's.
    """
    formed = drawn.withColumn("form", form_of(F.col("value"), F.col("kind")))
    ring = Window.partitionBy("kind", "form").orderBy(F.sha2(F.concat_ws("|", F.lit(key), "kind", "value"), 256), "value")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    swapped = (
        formed.join(used_up, ["kind", "form"], "left_semi")
        .withColumn("replacement", F.coalesce(F.lead("value").over(ring), F.first("value").over(whole)))
        .withColumn("attempt", F.lit(-1))
    )
    return formed.join(used_up, ["kind", "form"], "left_anti").select(drawn.columns).union(swapped.select(drawn.columns))


def form_of(value: Column, kind: Column) -> Column:
    """What a replacement keeps of a number or network address; '' for kinds that can't run out."""
    number = F.concat(F.length(value).cast("string"), F.when(value.startswith("0"), " from 0").otherwise(""))
    return F.when(kind == "number", number).when(kind == "address", "address").otherwise("")


def distinct_replacements(values: DataFrame, key: str, attempts: int = 20) -> DataFrame:
    """``values`` (``kind``, ``value``) with ``replacement``: no two alike, none a value itself.

    Where replacements collide, all but the least value draw again until no collision is left.
    Numbers and addresses can run out, when the corpus holds about half of all that have the same
    form. If one still collides after so many ``attempts``, all values of its form replace each
    other: no two get the same one and none keeps its own. Only counts reach the driver.
    """
    drawn = stored(
        values.distinct().withColumn("attempt", F.lit(0)).withColumn("replacement", invented(F.col("value"), F.col("kind"), F.col("attempt"), key)),
        "replacements",
    )
    for done in itertools.count(1):
        shared = drawn.groupBy("kind", "replacement").agg(F.min("value").alias("first"), F.count("*").alias("n")).where("n > 1")
        taken = (
            drawn.join(shared, ["kind", "replacement"])
            .where("value > first")
            .select("kind", "value")
            .union(drawn.where("attempt >= 0").select("kind", "value", "replacement").join(drawn.select("kind", F.col("value").alias("replacement")), ["kind", "replacement"]).select("kind", "value"))
            .distinct()
            .withColumn("again", F.lit(1))
        )
        taken = stored(taken, "collisions")
        if taken.isEmpty():
            break
        if done >= attempts:
            used_up = taken.select("kind", form_of(F.col("value"), F.col("kind")).alias("form")).where("form <> ''").distinct()
            if not used_up.isEmpty():
                drawn = stored(exchanged(drawn, used_up, key), "replacements")
                continue
        attempt = F.col("attempt") + F.coalesce("again", F.lit(0))
        drawn = stored(
            drawn.join(taken, ["kind", "value"], "left")
            .select("kind", "value", attempt.alias("attempt"), "again", "replacement")
            .withColumn("replacement", F.when(F.col("again").isNull(), F.col("replacement")).otherwise(invented(F.col("value"), F.col("kind"), F.col("attempt"), key)))
            .drop("again"),
            "replacements",
        )
    return drawn


def renamed(words: Column, gender: Column, written: Column) -> Column:
    """``words`` with every part of a name replaced that ``written`` has, for that gender if it can."""
    other = F.when(gender == "male", "female").otherwise("male")
    return F.array_join(
        F.transform(
            F.split(words, " "),
            lambda w: F.coalesce(
                F.element_at(written, F.concat(gender, F.lit("|"), F.lower(w))), F.element_at(written, F.concat(other, F.lit("|"), F.lower(w))), w
            ),
        ),
        " ",
    )


def known_parts(words: Column, gender: str, written: Column) -> Column:
    """How many of ``words`` are parts of names of that gender."""
    return F.size(F.filter(F.split(words, " "), lambda w: F.map_contains_key(written, F.concat(F.lit(f"{gender}|"), F.lower(w)))))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every mail address, network address, long number, secret and titled name replaced.

    Replacements keep the form of each mention: digits stay digits, letters keep their case,
    punctuation stays, names keep title, gender, script and number of words. Each part of a name
    has its own replacement, so full and short forms agree. Where a text names a person with a
    title, the parts of that name are replaced in all of it, also without the title; if a man and
    a woman share a part that stands alone, it counts as hers. Adds ``replaced``, the number of
    mentions; existing columns of that name are replaced. Null and
    empty texts stay as they are, and repeated rows get equal texts.
    """
    is_name = F.col("kind").isin("male", "female")
    found = stored(
        docs.select("doc_id", F.xxhash64("text").alias("row_key"), F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))).alias("entity"))
        .withColumn("kind", kind_of(F.col("entity")))
        .withColumn("value", canonical(F.col("entity"), F.col("kind")))
        .withColumn("value", F.explode(F.when(is_name, F.split("value", " ")).otherwise(F.array("value"))))
        .withColumn("entity", F.when(is_name, F.concat_ws("|", "kind", "value")).otherwise(F.col("entity")))
        .distinct(),
        "entities",
    )
    replacements = distinct_replacements(found.select("kind", "value"), key)
    by_text = (
        found.join(replacements, ["kind", "value"])
        .withColumn("written", written_like(F.col("entity"), F.col("kind"), F.col("replacement")))
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("row_key").alias("_row_key"))
        .agg(F.map_from_entries(F.collect_list(F.struct("entity", "written"))).alias("_written"), F.max(is_name).alias("_named"))
    )
    pieces = F.split("text", ENTITY, -1)
    mentions, written = F.col("_mentions"), F.col("_written")

    def replaced(mention: Column) -> Column:
        kind = kind_of(mention)
        name = F.concat(F.regexp_extract(mention, r"^\S+ ", 0), renamed(F.regexp_replace(mention, r"^\S+ ", ""), kind, written))
        return F.when(F.col("_named") & kind.isin("male", "female"), name).otherwise(F.element_at(written, mention))

    def without_names(piece: Column) -> Column:
        """Text between the mentions, where names come without a title."""
        runs = F.regexp_extract_all(piece, F.lit(CAPITALISED), F.lit(0))

        def run(words: Column) -> Column:
            gender = F.when(known_parts(words, "male", written) > known_parts(words, "female", written), "male").otherwise("female")
            return renamed(words, gender, written)

        return F.array_join(
            F.transform(F.split(piece, CAPITALISED, -1), lambda rest, i: F.concat(rest, F.coalesce(run(F.get(runs, i)), F.lit("")))), ""
        )

    text = F.array_join(
        F.transform(
            pieces,
            lambda piece, i: F.concat(F.when(F.col("_named"), without_names(piece)).otherwise(piece), F.coalesce(replaced(F.get(mentions, i)), F.lit(""))),
        ),
        "",
    )
    untitled = F.filter(
        F.flatten(F.transform(pieces, lambda piece: F.regexp_extract_all(piece, F.lit(CAPITALISED), F.lit(0)))),
        lambda words: known_parts(words, "male", written) + known_parts(words, "female", written) > 0,
    )
    return (
        docs.join(by_text, docs["doc_id"].eqNullSafe(by_text["_doc_id"]) & (F.xxhash64(docs["text"]) == by_text["_row_key"]), "left")
        .withColumn("_mentions", F.when(F.col("_written").isNotNull(), F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))))
        .withColumn("replaced", F.coalesce(F.array_size("_mentions"), F.lit(0)) + F.when(F.col("_named"), F.size(untitled)).otherwise(0))
        .withColumn("text", F.when(F.col("_written").isNull(), F.col("text")).otherwise(text))
        .drop("_doc_id", "_row_key", "_written", "_named", "_mentions")
    )
