"""Replacing personal data and secrets by made-up values of the same kind.

Every value found is replaced by one drawn from a keyed hash of it: the same
value gets the same surrogate in every document and spelling, an address stays
an address and a number keeps its punctuation and length. Surrogates that two
values would share, or that are another value of the corpus, are drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.llm.common import documents, saved

#: One part of a person's name, without a possessive ending.
NAME = r"(?<!\p{L})\p{Lu}(?:(?:['’-](?!s(?!\p{L})))?\p{L})+"
#: Titles of women, of men and of either, and given names that are hardly ever other words.
WOMEN_TITLES = "Mrs|MRS|Ms|MS|Miss|Frau|Mme|Madame|Sra|Señora|Г-жа|г-жа"
MEN_TITLES = "Mr|MR|Herr|Monsieur|Sr|Señor|Г-н|г-н"
TITLES = "Dr|DR|Prof|Professor|Doctor"
WOMEN = (
    "Alice|Amanda|Amy|Andrea|Angela|Anna|Anne|Barbara|Betty|Brenda|Carla|Carmen|Carol|Caroline|Catherine|Charlotte|Christine|Clara|Claudia|Cynthia"
    "|Deborah|Diana|Donna|Dorothy|Elena|Elisabeth|Elizabeth|Emily|Emma|Eva|Hannah|Helen|Helena|Ingrid|Irene|Isabel|Jane|Janet|Jennifer|Jessica|Julia"
    "|Karen|Katharina|Kimberly|Laura|Linda|Lisa|Lucia|Margaret|María|Maria|Marie|Martha|Mary|Melissa|Michelle|Monika|Nancy|Nicole|Olivia|Pamela"
    "|Patricia|Rachel|Rebecca|Ruth|Sabine|Samantha|Sandra|Sarah|Sharon|Sofia|Sophie|Stephanie|Susan|Teresa|Ursula|Virginie")
MEN = (
    "Alexander|Andrew|Anthony|Antonio|Benjamin|Brian|Carlos|Charles|Christopher|Daniel|David|Dennis|Diego|Donald|Edward|Eric|Fernando|Frank|François"
    "|Gary|George|Gregory|Hans|Henry|Jack|Jacob|James|Jason|Jean|Jeffrey|Jerry|John|Jonathan|Jorge|José|Joseph|Joshua|Juan|Jürgen|Kenneth|Kevin|Klaus"
    "|Larry|Luis|Manuel|Matthew|Michael|Miguel|Nicholas|Patrick|Paul|Pedro|Peter|Philippe|Pierre|Raymond|Richard|Robert|Ronald|Ryan|Samuel|Scott"
    "|Stefan|Stephen|Steven|Thomas|Timothy|William|Wolfgang")
GROUP = "[0-9A-Fa-f]{1,4}"
#: What may be replaced, tried in this order at every place of a text.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[0-9])",
    "ipv6": rf"(?<![\p{{L}}\p{{N}}])(?=[0-9A-Fa-f]{{0,4}}:)(?:(?:{GROUP}:){{7}}{GROUP}|(?=[A-Fa-f:]*[0-9])(?:{GROUP}(?::{GROUP}){{0,6}})?::(?:{GROUP}(?::{GROUP}){{0,6}})?)(?![\p{{L}}\p{{N}}:]|\.[0-9])",
    "card": r"(?<![\p{L}\p{N}+])[0-9](?:[ -]?[0-9]){12,18}(?![\p{L}\p{N}])",
    "social security": r"(?<![\p{L}\p{N}-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\p{L}\p{N}-])",
    # With a country code or brackets any grouping; without, area codes as they are written at home; and local numbers that say so.
    "phone": (r"(?<![\p{L}\p{N}-])(?:(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}"
              r"|\+[0-9]{1,3}[ .-]?[0-9]{2,4}[ .-][0-9]{3,4}[ .-]?[0-9]{4}|(?:1[ .-])?[2-9][0-9]{2}[ .-][2-9][0-9]{2}[ .-][0-9]{4}"
              r"|0[0-9]{1,4}[ .-][0-9]{3,4}[ .-]?[0-9]{4}|555-[0-9]{4}|(?i:phone|tel|call|fax|mobile)[.:]{0,2} [2-9][0-9]{2}-[0-9]{4}"
              r"|(?:\+[0-9]{1,3}[ .-]?[0-9]|0[0-9])(?:[ .-][0-9]{2}){4}|\+[0-9]{8,15}|\+[0-9]{1,3}[ .-][0-9]{2,5}[ .-]?[0-9]{5,9})(?![\p{L}\p{N}]|-[0-9])"),
    "access key": r"(?<![\p{L}\p{N}])A[KS]IA[A-Z0-9]{16}(?![\p{L}\p{N}])",
    "secret": r"""(?<!\p{L})(?i:password|passwd|pwd|secret|token|api[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?[^\s"',;]{6,}+""",
    "woman": rf"(?<!\p{{L}})(?=\p{{L}})(?:(?:{WOMEN_TITLES})\.? {NAME}(?: {NAME})?|(?:(?:{TITLES})\.? )?(?:{WOMEN}) {NAME})",
    "man": rf"(?<!\p{{L}})(?=\p{{L}})(?:(?:{MEN_TITLES})\.? {NAME}(?: {NAME})?|(?:(?:{TITLES})\.? )?(?:{MEN}) {NAME})",
    "person": rf"(?<!\p{{L}})(?:{TITLES})\.? {NAME}(?: {NAME})?",
}
PEOPLE = ("man", "woman", "person")
NUMBERS = ("card", "social security", "phone")
ANY = "|".join(PATTERNS.values())
#: Country codes, for numbers written without separators.
COUNTRY = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
#: What of a match stays: the words that only say what it is, country codes and the zero in their place.
LEAD = rf"""^(?:(?i:password|passwd|pwd|secret|token|api[_-]?key)["']?\s{{0,3}}[=:]\s{{0,3}}["']?|\+(?:[0-9]{{1,3}}(?=[^0-9])|{COUNTRY})|0(?=[0-9](?:[ .-][0-9]{{2}}){{4}}$)|A[KS]IA|(?i:phone|tel|call|fax|mobile)[.:]{{0,2}} |(?:{WOMEN_TITLES}|{MEN_TITLES}|{TITLES})\.? )"""
#: Letters that keyed letters are drawn from, by script; 16 each, one per hexadecimal digit.
LATIN, CYRILLIC, GREEK = "bcdfghklmnprstvz", "бвгдзклмнпрстфхц", "βγδζθκλμνξπρστφχ"
VOWELS = {"latin": "aeiouaeiouaeioua", "cyrillic": "аеиоуаеиоуаеиоуа", "greek": "αειοωαειοωαειοωα"}
HEX = "0123456789abcdef"


def kind(value: Column) -> Column:
    """Which of the patterns a match belongs to; null for a long number that cannot be a card's.

    A card number has a valid check digit, and thirteen digits from 978 or 979 on are a book's.
    """
    out = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        out = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(out)
    digits = F.regexp_replace(value, "[^0-9]", "")
    card = F.call_function("luhn_check", digits) & ~digits.rlike("^97[89][0-9]{10}$")
    return F.when((out != "card") | card, out)


def lead(value: Column, of: Column) -> Column:
    """The start of a match that stays as it is."""
    return F.when(of.isin("email", "ip", "ipv6"), "").otherwise(F.regexp_extract(value, LEAD, 0))


def canonical(body: Column, of: Column) -> Column:
    """One form for all spellings of a match without its lead: digits alone, one case, or all groups of an address."""
    before, after = (F.filter(F.split(F.coalesce(F.get(F.split(F.lower(body), "::", -1), F.lit(k)), F.lit("")), ":"), lambda x: x != "") for k in (0, 1))
    groups = F.concat(before, F.array_repeat(F.lit("0"), 8 - F.size(before) - F.size(after)), after)
    groups = F.array_join(F.transform(groups, lambda x: F.regexp_replace(x, "^0+(?=.)", "")), ":")
    return (F.when(of == "ipv6", groups).when(of.isin(*NUMBERS), F.regexp_replace(body, "[^0-9]", "")).when(of == "email", F.lower(body))
            .when(of.isin(*PEOPLE), F.initcap(body)).otherwise(body))


def luhn_digit(digits: Column) -> Column:
    """The check digit that makes ``digits`` followed by it a valid card number."""
    each = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), lambda c, i: F.when(
        i % 2 == 1, c.cast("int")).otherwise((c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))))
    return ((10 - F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10) % 10).cast("string")


def reshaped(body: Column, draw: Column, of: Column) -> Column:
    """Replace every letter and digit by a keyed one of the same script, case and sort."""
    hexadecimal = body.rlike("^[0-9a-f]+$")
    person = of.isin(*PEOPLE)
    chars = F.split(body, "(?<=.)(?=.)")

    def one(c: Column, i: Column) -> Column:
        at = F.substr(draw, (i % 128 + 1).cast("int"), F.lit(1))
        vowel = person & (i % 2 == 1)
        small = F.lower(c)
        letter = (F.when(small.rlike("[а-яё]"), F.when(vowel, F.translate(at, HEX, VOWELS["cyrillic"])).otherwise(F.translate(at, HEX, CYRILLIC)))
                  .when(small.rlike("[α-ωά-ώ]"), F.when(vowel, F.translate(at, HEX, VOWELS["greek"])).otherwise(F.translate(at, HEX, GREEK)))
                  .when(hexadecimal, F.translate(at, HEX, "abcdefabcdefabcd"))
                  .when(vowel, F.translate(at, HEX, VOWELS["latin"])).otherwise(F.translate(at, HEX, LATIN)))
        return (F.when(c.rlike("[0-9]"), F.translate(at, HEX, "0123456789234567"))
                .when(c.rlike(r"\p{L}"), F.when(c == small, letter).otherwise(F.upper(letter))).otherwise(c))

    return F.array_join(F.transform(chars, one), "")


def surrogate(body: Column, of: Column, same: Column, turn: Column, key: str) -> Column:
    """The replacement for a match without its lead, drawn from its canonical form ``same``.

    Every third turn adds two letters, so short values never run out of surrogates.
    """
    more = (F.floor(turn / 3) * 2).cast("int")
    draw = F.sha2(F.concat_ws("\n", F.lit(key), of, same, turn.cast("string")).cast("binary"), 512)
    octets = F.array_join(F.transform(F.array(*map(F.lit, (1, 3, 5, 7))), lambda i: (
        F.conv(F.substr(draw, i, F.lit(2)), 16, 10).cast("int") % 254 + 1).cast("string")), ".")
    # Numbers: draw all digits first, then put them between the original's separators.
    digits = reshaped(same, draw, of)
    first = F.when(of == "card", F.left(same, F.lit(1))).otherwise(F.translate(F.left(digits, F.lit(1)), "01", "23"))
    digits = F.concat(first, F.substr(digits, F.lit(2)))
    body_digits = F.substr(digits, F.lit(1), F.length(digits) - 1)
    digits = F.when((of == "card") & F.call_function("luhn_check", same), F.concat(body_digits, luhn_digit(body_digits))).otherwise(digits)
    spaced = F.array_join(F.transform(F.split(body, "[0-9]", -1), lambda gap, i: F.concat(
        F.when(i > 0, F.substr(digits, i.cast("int"), F.lit(1))).otherwise(""), gap)), "")
    # Public suffixes stay, so an address still reads as one.
    suffix = F.regexp_extract(body, r"\.[^.@]+$", 0)
    address = F.concat(reshaped(F.concat(F.repeat(F.lit("x"), more), F.substr(body, F.lit(1), F.length(body) - F.length(suffix))), draw, of), suffix)
    # Names end as names of that gender do. In capitals they are the same names.
    capitals = body == F.upper(body)
    written = F.when(capitals, F.initcap(body)).otherwise(body)
    name = reshaped(F.concat(written, F.repeat(F.lower(F.left(written, F.lit(1))), more)), draw, of)
    name = F.when(of == "woman", F.regexp_replace(F.regexp_replace(F.regexp_replace(
        name, r"[a-z](?!\p{L})", "a"), r"[а-яё](?!\p{L})", "а"), r"[α-ω](?!\p{L})", "α")).otherwise(name)
    name = F.when(capitals, F.upper(name)).otherwise(name)
    return F.when(of == "ip", octets).when(of == "ipv6", F.regexp_replace(F.left(draw, F.lit(32)), "(.{4})(?=.)", "$1:")).when(of.isin(*NUMBERS), spaced).when(of == "email", address).when(
        of.isin(*PEOPLE), name).when(of == "access key", reshaped(body, draw, of)).otherwise(
        reshaped(F.concat(body, F.repeat(F.lit("x"), more)), draw, of))


def assigned(values: DataFrame, key: str) -> DataFrame:
    """For distinct ``kind`` and ``same``, the ``turn`` at which each gets a surrogate of its own."""
    # Names are also replaced without their title, so men and women share one pool.
    pool = F.when(F.col("kind").isin(*PEOPLE), "person").otherwise(F.col("kind")).alias("pool")
    one = F.concat_ws("\n", "same", "kind")
    drawn = values.withColumn("turn", F.lit(0))
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        # Drawing takes far longer than its few bytes suggest, so it is dealt to a fixed number of tasks.
        drawn = saved(drawn.repartition(tasks, "kind", "same").select("*", pool, F.lower(surrogate(F.col("same"), F.col("kind"), F.col("same"), F.col("turn"), key)).alias("new")), "surrogates")
        real = values.select(pool, F.lower("same").alias("new"), F.lit(None).cast("string").alias("one")).distinct()
        taken = (drawn.select("pool", "new", one.alias("one")).unionByName(real).groupBy("pool", "new")
                 .agg(F.count(F.lit(1)).alias("n"), F.count("one").alias("drawn"), F.min("one").alias("first"), F.max(F.col("one").isNull()).alias("real"))
                 .where("n > 1 and drawn > 0"))
        if taken.isEmpty():
            return drawn.drop("pool", "new")
        # The first of those that share a surrogate keeps it, unless it is a real value.
        drawn = drawn.join(taken.select("pool", "new", "first", "real"), ["pool", "new"], "left").select(
            "kind", "same", (F.col("turn") + F.when(F.col("real") | (F.col("first") != one), 1).otherwise(0)).alias("turn"))


def renamed(gap: Column, names: Column) -> Column:
    """``gap`` with every name that ``names`` holds replaced, others unchanged."""
    words = F.regexp_extract_all(gap, F.lit(NAME), F.lit(0))
    new = F.transform(words, lambda w: F.coalesce(F.get(names["new"], (F.array_position(names["body"], w) - 1).cast("int")), w))
    return F.array_join(F.transform(F.split(gap, NAME, -1), lambda rest, i: F.concat(rest, F.coalesce(F.get(new, i), F.lit("")))), "")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns unchanged.

    Replaced are e-mail and IP addresses, card, phone and social security numbers,
    access keys, passwords and tokens behind their keyword, and names behind a title
    or with a common given name, with all other places in the same text where a part of
    such a name stands. Numbers count only in a form they are written in, cards only with a
    valid check digit. What looks the same but is not cannot always be told apart. Null and empty texts stay as they are, rows that
    repeat each stay, and the same ``key`` gives the same surrogates in any run
    over the same values.
    """
    rows = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("text").alias("text_key"))
    found = saved(rows.where(F.col("text").rlike(ANY)).select("text_key", F.posexplode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("at", "value"))
                  .withColumn("kind", kind(F.col("value"))).withColumn("lead", lead(F.col("value"), F.col("kind")))
                  .withColumn("body", F.expr("substr(value, length(lead) + 1)")), "personal_data")
    person = F.col("kind").isin(*PEOPLE)
    # Each part of a name has a surrogate of its own, so a person keeps it however they are called.
    parts = (found.where("kind IS NOT NULL").select("kind", "value", "lead", "body").distinct()
             .select("kind", "value", "lead", F.posexplode(F.when(person, F.split("body", " ")).otherwise(F.array("body"))).alias("part", "body"))
             .withColumn("same", canonical(F.col("body"), F.col("kind"))))
    turns = assigned(parts.select("kind", "same").distinct(), key)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spelled = (parts.join(turns, ["kind", "same"]).repartition(tasks, "value")
               .withColumn("new", surrogate(F.col("body"), F.col("kind"), F.col("same"), F.col("turn"), key))
               .groupBy("value", "lead", "kind").agg(F.array_sort(F.collect_list(F.struct("part", "body", "new"))).alias("parts"))
               .select("value", F.concat("lead", F.array_join(F.col("parts")["new"], " ")).alias("new"),
                       F.when(person, F.transform("parts", lambda p: F.struct(p["body"].alias("body"), p["new"].alias("new")))).alias("names")))
    # A value that fills many rows is split across tasks: both sides of this join are shuffled.
    news = (found.select("text_key", "at", "value").distinct().join(saved(spelled, "surrogates"), "value", "left")
            .withColumn("new", F.coalesce("new", "value")).groupBy("text_key")
            .agg(F.array_sort(F.collect_list(F.struct("at", "new", "names"))).alias("all"))
            .select("text_key", F.col("all")["new"].alias("news"),
                    F.array_distinct(F.flatten(F.filter(F.col("all")["names"], lambda n: n.isNotNull()))).alias("names")))
    filled = F.array_join(F.transform(F.split("text", ANY, -1), lambda gap, i: F.concat(
        F.when(F.size("names") > 0, renamed(gap, F.col("names"))).otherwise(gap), F.coalesce(F.try_element_at("news", (i + 1).cast("int")), F.lit("")))), "")
    text = F.when(F.col("news").isNull(), F.col("text")).otherwise(filled)
    return rows.join(news, "text_key", "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")


def documents_without_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with personal data replaced."""
    return replace_personal_data(documents(spark, base_dir), key="boxline")
