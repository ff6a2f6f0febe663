"""Personal data replaced by keyed surrogates of the same type, format, script and gender.

Everything here is a DataFrame plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.llm.workspace import Workspace

#: Titles and given names that mark a person's name, by gender.
MALE_TITLES = "Mr Sir Herr Monsieur Señor Sr Господин"
FEMALE_TITLES = "Mrs Ms Miss Madam Frau Madame Mme Mlle Señora Sra Госпожа"
OTHER_TITLES = "Dr Prof Professor Doctor Rev Доктор Профессор"
MALE_NAMES = (
    "James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Mark Paul Peter George Hans Klaus Jürgen Stefan "
    "Pierre Jean Luc Jacques Carlos José Juan Miguel Pedro Luis Иван Пётр Алексей Сергей Дмитрий"
)
FEMALE_NAMES = (
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emma Anna Laura Julia Alice Jane Monika Ursula Sabine Petra "
    "Marie Sophie Claire Camille María Carmen Lucía Isabel Elena Анна Мария Ольга Елена Наталья"
)
_either = lambda words: "|".join(words.split())
TITLES = _either(f"{MALE_TITLES} {FEMALE_TITLES} {OTHER_TITLES}")
#: Titles in front of one name. Java's matcher needs stack for each turn of a repeated group, so all repeated groups are bounded.
MOST_TITLES = 4
_NAME = rf"(?!(?:{TITLES})(?![\p{{L}}'’-]))\p{{Lu}}[\p{{L}}'’-]+"
#: Numbers in pairs, with a trunk zero, or with a country code in any grouping; dates and decimals are none.
_GROUPED = (
    r"(?:\d{2,3}(?:[ .-]\d\d){3,4}|\d(?:[ .-]\d\d){4}"
    r"|(?!0\.|\d\d[ .-]\d\d[ .-]\d{4}(?!\d))(?=(?:[ .-]?\d){8,15}(?![ .-]?\d))0\d{1,4}(?:[ .-]\d{2,7}){1,5}"
    r"|(?=\+(?:[ .()-]{0,3}\d){8,15}(?![ .-]?\d))\+\d{1,4}(?:[ .()-]{1,3}\d{1,7}){1,7})"
)
#: Patterns of the types, in the order in which they are tried at each place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}",
    "address": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "number": r"(?<![\w.+])(?:\d{3}-\d{2}-\d{4}|\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)",
    "phone": rf"(?<![\w.+])(?:{_GROUPED}(?![ .-]?\d)|" r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ -])\d{3,4}[ .-]?\d{3,4}|\d{3}\.\d{3}\.\d{4}|\+\d{8,15})(?!\w)",
    "name": rf"(?<!\w)(?:(?:(?:{TITLES})\.? ){{1,{MOST_TITLES}}}+{_NAME}(?: {_NAME})?|(?:{_either(MALE_NAMES)}|{_either(FEMALE_NAMES)}) {_NAME})",
}
ANY = "|".join(PATTERNS.values())
#: What may stand between the digits of one number, however it is written.
SPACING = r"[ .()-]"
#: Syllables of made-up names by script, and their endings by gender: male, female, family.
SYLLABLES = {"latin": "ba be da do fa ga ka ke la le ma mi na no pa ra re sa ta va".split(), "cyrillic": "ба ве да до га ка ке ла ле ма ми на но па ра ре са та ва зо".split()}
ENDINGS = {"latin": {"male": "ron", "female": "lia", "family": "berg"}, "cyrillic": {"male": "рон", "female": "лия", "family": "енко"}}
#: Turns after which surrogates that still collide grow, by one syllable, letter or digit a turn.
SAME_SIZE_TURNS = 3


def _digit(digest: str, place: Column, base: int) -> Column:
    """A number below ``base`` from two hexadecimal digits of a 128-digit digest."""
    return F.conv(F.substring(F.col(digest), (2 * place) % 126 + 1, F.lit(4)), 16, 10).cast("int") % base


def _grown(digest: str, made: Callable[[Column], Column]) -> Column:
    """What a surrogate is longer by in later turns, from ``made`` at each added place."""
    added = F.col("turn") - SAME_SIZE_TURNS
    return F.when(added > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(added, F.lit(1))), lambda k: made(_digit(digest, 5 * k + 2, 1 << 16))), "")).otherwise("")


def _same_format(value: str, digest: str) -> Column:
    """Digits become digits and letters letters of the same case; a country code, separators and an address's domain ending stay.

    Where all surrogates of that form are taken, e-mail addresses get letters in front and numbers digits at the end.
    """
    last = F.when(F.col("type") == "email", F.length(value) - F.instr(F.reverse(value), ".") + 1).otherwise(F.length(value))
    first = F.when(F.col("type") == "phone", F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0))).otherwise(0)

    def changed(char: Column, place: Column, kept: Column) -> Column:
        new = (
            F.when((place < kept["first"]) | (place >= kept["last"]), char)
            .when(char.between("0", "9"), _digit(digest, counted(place), 10).cast("string"))
            .when(char.between("a", "z"), F.char(97 + _digit(digest, counted(place), 26)))
            .when(char.between("A", "Z"), F.char(65 + _digit(digest, counted(place), 26)))
        )
        return F.coalesce(new, char)

    def counted(place: Column) -> Column:
        # Only numbers are written with different spacing; they are short, e-mail addresses need not be.
        digits = F.length(F.regexp_replace(F.substring(F.col(value), F.lit(1), place), SPACING, ""))
        return F.when(F.col("type").isin("number", "phone"), digits).otherwise(place)

    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: (_digit(digest, 3 * k, 254) + 1).cast("string"))
    return F.when(F.col("type") == "address", F.array_join(octets, ".")).otherwise(
        F.concat(
            F.when(F.col("type") == "email", _grown(digest, lambda n: F.char(97 + n % 26))).otherwise(""),
            # An array of one element, so that its bounds are worked out once and not for every character.
            F.transform(
                F.array(F.struct(first.alias("first"), last.alias("last"))),
                lambda kept: F.array_join(F.transform(F.split(value, ""), lambda char, place: changed(char, place, kept)), ""),
            )[0],
            F.when(F.col("type").isin("number", "phone"), _grown(digest, lambda n: (n % 10).cast("string"))).otherwise(""),
        )
    )


def _made_name(digest: str) -> Column:
    """A name of four syllables or more in the original's script, ending as its gender does."""
    def of(script: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        ending = F.element_at(F.create_map(*(F.lit(x) for pair in ENDINGS[script].items() for x in pair)), F.col("role"))
        return F.initcap(F.concat(*(syllables[_digit(digest, F.lit(3 * k), 20)] for k in range(4)), _grown(digest, lambda n: F.get(syllables, n % 20)), ending))

    return F.when(F.col("part").rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))


def replace_personal_data(docs: DataFrame, key: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace e-mail and network addresses, phone, card and account numbers and persons' names.

    Returns the given rows with the new text in ``text_col`` and ``n_replaced``, the number of
    places that changed. The same value gets the same surrogate everywhere, different values
    get different ones, and no surrogate equals a value that occurs. E-mail addresses count as
    equal without regard to case, and a number keeps its new digits however it is spaced. Names are replaced word by word, so "Mr Smith" and "John
    Smith" keep the same family name; titles stay. Who has no ``key`` cannot redo the mapping.
    Persons are found by a title or a listed given name; others stay as they are. Names in
    Cyrillic letters get surrogates in Cyrillic letters, all others in Latin ones. Null texts
    stay null, texts without personal data stay as they are, texts of any length are replaced
    as a whole, and repeated rows get the same text. A column named ``n_replaced`` is replaced.
    """
    work = Workspace(docs.sparkSession, "surrogates")
    text = F.col(text_col).cast("string")
    row = F.xxhash64(F.col(id_col), text)
    found = work.stage(docs.select(row.alias("row"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("values")).where("size(values) > 0"))
    value = F.col("value")
    kind = F.coalesce(*(F.when(value.rlike(rf"^(?:{p})$"), name) for name, p in PATTERNS.items()), F.lit("number"))
    places = work.stage(found.select("row", F.explode(F.array_distinct("values")).alias("value")).distinct())
    typed = places.select("value").distinct().withColumn("type", kind)
    title = rf"^(?:{TITLES})\.?$"
    words = F.filter(F.split("value", " "), lambda w: ~w.rlike(title))
    female = value.rlike(rf"^(?:(?:{_either(OTHER_TITLES)})\.? ){{0,{MOST_TITLES}}}(?:{_either(FEMALE_TITLES)}|{_either(FEMALE_NAMES)})\b")
    people = F.transform(
        words,
        lambda w, k: F.struct(w.alias("part"), F.when(k == F.size(words) - 1, "family").when(female, "female").otherwise("male").alias("role")),
    )
    plain = F.array(F.struct(F.when(F.col("type") == "email", F.lower("value")).otherwise(value).alias("part"), F.lit("").alias("role")))
    parts = work.stage(typed.select("value", "type", F.posexplode(F.when(F.col("type") == "name", people).otherwise(plain)).alias("at", "p")).select("value", "type", "at", "p.*"))

    waiting = parts.select("type", "part", "role").distinct().withColumn("turn", F.lit(0))
    taken = parts.select(F.lower("part").alias("surrogate")).distinct()
    settled = None
    while True:
        spelled = F.when(F.col("type").isin("number", "phone"), F.regexp_replace("part", SPACING, "")).otherwise(F.col("part"))
        digest = F.sha2(F.concat_ws("\x00", F.lit(key), "type", "role", spelled, "turn"), 512)
        tried = waiting.withColumn("digest", digest)
        tried = tried.withColumn("surrogate", F.when(F.col("type") == "name", _made_name("digest")).otherwise(_same_format("part", "digest"))).drop("digest")
        rank = F.row_number().over(Window.partitionBy(F.lower("surrogate")).orderBy("type", "role", "part"))
        free = tried.withColumn("rank", rank).join(taken.withColumnRenamed("surrogate", "used"), F.lower("surrogate") == F.col("used"), "left")
        tried = work.stage(free.withColumn("good", (F.col("rank") == 1) & F.col("used").isNull()).drop("rank", "used"))
        good = tried.where("good").drop("good", "turn")
        settled = good if settled is None else settled.unionByName(good)
        taken = taken.unionByName(good.select(F.lower("surrogate").alias("surrogate")))
        waiting = tried.where("not good").drop("good", "surrogate").withColumn("turn", F.col("turn") + 1)
        if waiting.isEmpty():
            break

    titles = F.regexp_extract("value", rf"^(?:(?:{TITLES})\.? ){{0,{MOST_TITLES}}}", 0)
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "surrogate"))), lambda p: p["surrogate"]), " ")
    mapping = work.stage(
        parts.join(settled, ["type", "part", "role"]).groupBy("value", "type").agg(joined.alias("new"))
        .select("value", F.when(F.col("type") == "name", F.concat(titles, "new")).otherwise(F.col("new")).alias("new"))
    )
    replacements = work.stage(places.join(mapping, "value").groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("value", "new"))).alias("new")))

    between = F.split("text", ANY, -1)
    values = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    renewed = F.concat(F.transform(values, lambda v: F.element_at("new", v)), F.array(F.lit("")))
    woven = F.array_join(F.zip_with(between, renewed, lambda a, b: F.concat(a, b)), "")
    others = [c for c in docs.columns if c not in (text_col, "n_replaced")]
    quoted = lambda c: "`" + c.replace("`", "``") + "`"
    # The given columns travel in one struct, so that none clashes with the new ones. Always a
    # sort-merge join, so that the plan is the same for every size of the corpus.
    return (
        docs.select(row.alias("row"), text.alias("text"), F.struct(*[F.col(quoted(c)) for c in others]).alias("others"))
        .join(replacements.hint("merge"), "row", "left")
        .select(
            "others",
            F.when(F.col("new").isNull(), F.col("text")).otherwise(woven).alias("made"),
            F.when(F.col("new").isNull(), 0).otherwise(F.size(values)).cast("long").alias("changed"),
        )
        .select(*[F.col("others").getField(c).alias(c) for c in others], F.col("made").alias(text_col), F.col("changed").alias("n_replaced"))
    )
