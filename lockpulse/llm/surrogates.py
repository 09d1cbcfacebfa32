"""Replacing personal data by surrogates of the same kind.

Every entity found in a text is replaced by an invented one that looks alike: digits by digits, letters by letters
of the same script and case, separators kept. Names are made of syllables, given names with an ending that suits the
person's title. Addresses have valid octets, bank accounts their country, accounts and cards valid check digits, secrets the
prefix that tells what they open. The replacement depends on a secret key and on the entity alone, so the same number, address or
surname gets the same surrogate wherever it stands and however it is punctuated. Names are found behind a title; where
the same text mentions them again without one, they are replaced as well. Surrogates are checked over the
whole corpus: if two entities would share one, or one would equal an entity that really occurs, another is drawn.

All work is done by Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockpulse.llm.scratch import written

WOMEN = "Mrs|Ms|Miss|Frau|Señora|Señorita|Sra|Srta|Dra|Madame|Mme|Mlle|Signora"
MEN = r"Mr|Herr|Señor|Sr|Monsieur|M(?=\.)|Signor"
ANYONE = "Dr|Prof|Professor"
TITLES = f"(?:{WOMEN}|{MEN}|{ANYONE})"
#: A capitalised word; a possessive 's isn't part of it.
WORD = r"\p{Lu}(?:\p{L}|['’-](?=\p{L}{2}))++"
#: Words that begin a sentence after "Elm Dr." or "John Smith Sr." and are hardly ever names, unlike He, So or Le.
NO_NAME = r"(?!(?:The|This|That|These|Those|There|They|It|Its|His|Our|Their|At|And|But|If|Is|For|From|With|When|While|After|Before|Then)(?!\p{L}))"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ALONE = r"(?<![\p{L}\p{N}])"
HEX = "[0-9A-Fa-f]{1,4}"
#: Country codes, so that a number's national part is the same however it is grouped.
COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: After a plus sign 7 to 15 digits in any grouping, but no decimal fraction; without one, the groupings in common use.
PHONES = (
    r"\+(?!\d++\.\d{1,7}+(?![ .()-]{0,2}\d))[1-9](?:[ .()\u00A0\u202F-]{0,3}\d){6,14}(?!\d)",
    r"\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)",
    r"\d{3}-\d{3}-\d{4}(?!\d)",
    r"[2-9]\d{2}(?:\.[2-9]\d{2}\.| [2-9]\d{2} )\d{4}(?![\d]|[.,]\d)",
    r"0[1-9](?:(?: \d{2}){4}|(?:\.\d{2}){4}|(?:-\d{2}){4})(?!\d)",
    r"\(?0[1-9]\d{0,3}\)?[ -]\d{3,4}[ -]?\d{3,4}(?!\d)",
)
#: Kinds of entity and how they are written. The first kind that fits at a place counts.
KINDS = {
    "email": r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_%+-][\p{L}\p{N}_.%+-]*+@(?:[\p{L}\p{N}-]++\.)++[\p{L}\p{N}-]*\p{L}",
    "iban": ALONE + r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])(?<=\d[A-Z0-9 ]{0,12})",
    "secret": ALONE + r"(?:(?=[A-Fa-f]*+\d)(?=\d*+[A-Fa-f])[0-9A-Fa-f]{32,128}|(?:sk|ghp|AKIA|xox[abp])(?=[-_A-Za-z]*+\d)[-_A-Za-z0-9]{16,128})(?![\p{L}\p{N}])",
    "ip": r"(?<![\d.])(?:" + OCTET + r"\.){3}" + OCTET + r"(?!\.?\d)",
    "ipv6": r"(?<![\p{L}\p{N}:.])(?=[23Ff][0-9A-Fa-f]{3}:)(?=[A-Fa-f:]*+\d)(?:(?:" + HEX + ":){7}" + HEX + "|(?!(?:[0-9A-Fa-f]*+:){9})" + HEX + "(?::" + HEX + "){0,6}::(?:" + HEX + "(?::" + HEX + r"){0,5})?)(?![\p{L}\p{N}:]|\.\d)",
    "phone": ALONE + "(?:" + "|".join(PHONES) + ")",
    "national_id": ALONE + r"\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": ALONE + r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)",
    "name": ALONE + rf"{TITLES}\.? {NO_NAME}{WORD}(?: {NO_NAME}{WORD})?",
}
PATTERN = "|".join(KINDS.values())
#: Every entity but a name has a digit or an at sign. Most texts have neither and needn't be searched further.
HINT = "[0-9@]"
TITLE = rf"(?=[DFHMPS]){TITLES}\.? \p{{Lu}}"
#: In texts with names, every other capitalised word is looked at as well: it may mention one of them again.
WITH_WORDS = f"{PATTERN}|{ALONE}{WORD}"
DIGITS_ONLY = ("phone", "national_id", "card")
#: After so many surrogates that were taken, those of the same length count as used up.
DRAWS = 8
#: Consonants and vowels of names, by the script of the letter that is replaced.
SYLLABLES = {"[a-z]": ("bdfglmnprstv", "aeiou"), r"\p{IsCyrillic}": ("бвгдзклмнпрст", "аеиоу"), r"\p{IsGreek}": ("βγδθκλμνπρστ", "αειου")}
NAMES = ("woman", "man", "anyone", "surname")
#: How secrets begin that say what they are for.
PREFIX = r"^(sk[-_](?:live_|test_|proj-)?|ghp_|AKIA|xox[abp]-|)"
#: Letters to draw from, by the script of the letter that is replaced.
ALPHABETS = {"[a-z]": "abcdefghijklmnopqrstuvwxyz", r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя", r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω", r"\p{L}": "aeioubdfgklmnprst"}


def kind_of(entity: Column) -> Column:
    """The first kind whose pattern fits the whole entity."""
    out = F.when(F.contains(entity, F.lit("@")), "email")
    for kind, pattern in list(KINDS.items())[1:-1]:
        out = out.when(entity.rlike(f"^(?:{pattern})$"), kind)
    return out.otherwise("name")


def parts_of(entity: Column) -> Column:
    """An entity as ``lead`` and ``tail``, which stay, and the ``parts`` between, each with its kind and its ``key``.

    The key is what makes two spellings the same: a number's digits, or else the part in lower case. Given name and
    surname are parts of their own, so that a person's surname alone leads to the same surrogate.
    """
    kind = kind_of(entity)
    lead = F.when(kind == "phone", F.regexp_extract(entity, f"^({COUNTRY}|)", 1)).when(kind == "ipv6", F.substring(entity, 1, 1)).when(kind == "name", F.regexp_extract(entity, r"^(\p{L}+\.? )", 1)).when(kind == "secret", F.regexp_extract(entity, PREFIX, 1)).otherwise("")
    tail = F.when(kind == "email", F.regexp_extract(entity, r"(\.\p{L}+)$", 1)).otherwise("")
    rest = F.substring(entity, F.length(lead) + 1, F.length(entity) - F.length(lead) - F.length(tail))
    given = F.when(entity.rlike(rf"^(?:{WOMEN})\.? "), "woman").when(entity.rlike(rf"^(?:{ANYONE})\.? "), "anyone").otherwise("man")
    words = F.split(rest, " ")

    def part(kind: Column, raw: Column) -> Column:
        key = F.when(kind.isin(*DIGITS_ONLY), F.regexp_replace(raw, r"\D", "")).otherwise(F.lower(raw))
        return F.struct(kind.alias("kind"), raw.alias("raw"), key.alias("key"))

    named = F.transform(words, lambda w, i: part(F.when((F.size(words) > 1) & (i == 0), given).otherwise("surname"), w))
    return F.struct(lead.alias("lead"), F.when(kind == "name", named).otherwise(F.array(part(kind, rest))).alias("parts"), tail.alias("tail"))


def remainder_97(account: Column) -> Column:
    """The remainder by 97 of an account's digits and letters, where a to z stand for 10 to 35."""
    signs = F.split(F.regexp_replace(account, "[^0-9a-z]", ""), "")

    def add(total: Column, c: Column) -> Column:
        number = F.ascii(c)
        return F.when(c == "", total).when(number >= 97, (total * 100 + number - 87) % 97).otherwise((total * 10 + number - 48) % 97)

    return F.aggregate(signs, F.lit(0), add)


def account_number(key: Column, drawn: Column) -> Column:
    """A bank account of the same country with the ``drawn`` digits and letters, and the two check digits that they need."""
    country, rest = F.substring(key, 1, 2), F.substring(drawn, F.lit(5), F.length(drawn))
    check = 98 - remainder_97(F.concat(rest, country, F.lit("00")))
    return F.concat(country, F.lpad(check.cast("string"), 2, "0"), rest)


def card_number(key: Column, drawn: Column) -> Column:
    """A card of the same kind, told by its first digit, with the ``drawn`` digits and the last one that they need."""
    body = F.concat(F.substring(key, 1, 1), F.substring(drawn, F.lit(2), F.length(drawn) - 2))
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    digits = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(c == "", 0).when(i % 2 == 0, doubled(c.try_cast("int"))).otherwise(c.try_cast("int")))
    return F.concat(body, F.pmod(-F.aggregate(digits, F.lit(0), lambda total, d: total + d), F.lit(10)).cast("string"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def surrogate_key(kind: Column, key: Column, attempt: Column, secret: str) -> Column:
    """The key of the entity that takes this one's place. It is a letter or digit longer for every ``DRAWS`` attempts."""
    key = F.concat(key, F.repeat(F.substring(key, -1, 1), F.floor(attempt / DRAWS).cast("int")))
    digest = F.concat(*[F.sha2(F.concat_ws("\x1f", F.lit(secret), F.lit(str(n)), kind, attempt.cast("string"), key), 256) for n in (0, 1)])
    return bound(key, lambda key: bound(digest, lambda digest: drawn_key(kind, key, digest)))


def drawn_key(kind: Column, key: Column, digest: Column) -> Column:
    """A key like ``key``, drawn by the hexadecimal digits of ``digest``."""
    draw = lambda i: F.conv(F.substring(digest, (i % 64) * 2 + 1, F.lit(2)), 16, 10).cast("int")
    is_name = kind.isin(*NAMES)

    def letter(c: Column, i: Column) -> Column:
        letters = F.when(c.rlike("[0-9]"), "0123456789").when(kind.isin("secret", "ipv6") & c.rlike("[a-f]"), "abcdef")
        for script, (consonants, vowels) in SYLLABLES.items():
            letters = letters.when(is_name & c.rlike(script), F.when(i % 2 == 0, consonants).otherwise(vowels))
        for script, own in ALPHABETS.items():
            letters = letters.when(c.rlike(script), own)
        return bound(letters.otherwise(c), lambda own: F.substring(own, draw(i) % F.greatest(F.length(own), F.lit(1)) + 1, F.lit(1)))

    def finished(plain: Column) -> Column:
        ending = F.when(key.rlike(r"\p{IsCyrillic}$"), F.when(kind == "woman", "а").otherwise("н")).when(key.rlike(r"\p{IsGreek}$"), F.when(kind == "woman", "α").otherwise("ς")).otherwise(F.when(kind == "woman", "a").otherwise("o"))
        octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (draw(i) % 254 + 1).cast("string")), ".")
        named = F.concat(F.substring(plain, F.lit(1), F.length(plain) - 1), ending)
        return F.when(kind == "ip", octets).when(kind == "iban", account_number(key, plain)).when(kind == "card", card_number(key, plain)).when(kind.isin("woman", "man"), named).otherwise(plain)

    return bound(F.array_join(F.transform(F.split(key, ""), letter), ""), finished)


def spelled(kind: Column, raw: Column, key: Column) -> Column:
    """Write ``key`` with the separators and the capitals of ``raw``; what it is longer by comes last."""
    digits = F.transform(F.split(raw, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(key, F.length(F.regexp_replace(F.substring(raw, F.lit(1), i + 1), r"\D", "")), F.lit(1))).otherwise(c))
    letters = F.transform(F.split(raw, ""), lambda c, i: F.when(c != F.lower(c), F.upper(F.substring(key, i + 1, F.lit(1)))).otherwise(F.substring(key, i + 1, F.lit(1))))
    used = F.when(kind.isin(*DIGITS_ONLY), F.length(F.regexp_replace(raw, r"\D", ""))).otherwise(F.length(raw))
    more = F.substring(key, used + 1, F.length(key))
    return F.when(kind == "ip", key).otherwise(F.concat(F.array_join(F.when(kind.isin(*DIGITS_ONLY), digits).otherwise(letters), ""), more))


def entities(text: Column) -> Column:
    """All entities of a text in their order; null if it can have none."""
    return F.when(text.rlike(HINT) | text.rlike(TITLE), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)))


def names_in(text: Column) -> Column:
    """The ``kind`` and ``key`` of each name that a text has behind a title; null if it has none."""
    titled = F.filter(entities(text), lambda e: e.rlike(rf"^{TITLES}\.? "))
    parts = F.flatten(F.transform(titled, lambda e: F.transform(parts_of(e)["parts"], lambda p: F.struct(p["kind"].alias("kind"), p["key"].alias("key")))))
    return F.when(text.rlike(TITLE), F.array_distinct(parts))


def occurring(df: DataFrame, text: str, *more: str) -> DataFrame:
    """The parts of all entities in the corpus: ``kind``, ``key`` and the columns ``more``; they may repeat."""
    found = df.select(*more, F.explode(entities(F.col(text))).alias("_entity"))
    return found.select(*more, F.explode(parts_of(F.col("_entity"))["parts"]).alias("_part")).select(*more, "_part.kind", "_part.key")


def redrawn(df: DataFrame, text: str, secret: str) -> DataFrame:
    """The entities whose first surrogate is taken, with the ``attempt`` that gives them one of their own."""
    real = written(occurring(df, text).distinct())
    drawn = real.withColumn("attempt", F.lit(0))
    taken = real.select("kind", F.col("key").alias("new"), F.lit(True).alias("is_real"))
    while True:
        drawn = drawn.withColumn("new", surrogate_key(F.col("kind"), F.col("key"), F.col("attempt"), secret))
        # the earliest attempt keeps a surrogate that several drew, so that what is settled stays settled
        owner = drawn.groupBy("kind", "new").agg(F.min(F.struct("attempt", "key")).alias("owner"))
        judged = drawn.join(owner, ["kind", "new"]).join(taken, ["kind", "new"], "left")
        clash = F.col("is_real").isNotNull() | (F.col("owner.key") != F.col("key"))
        judged = written(judged.select("kind", "key", "attempt", clash.alias("clash")))
        if judged.where("clash").isEmpty():
            return judged.where("attempt > 0").select("kind", "key", "attempt")
        drawn = judged.select("kind", "key", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def with_surrogates(df: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Replace all personal data in ``text`` and add ``n_replaced``.

    Whoever knows ``secret`` can find out what a surrogate stands for by trying. Null texts stay null with 0 replaced. Rows
    need no key, and equal texts are changed alike. An input column ``n_replaced`` is replaced. Surrogates depend on which
    entities occur in ``df`` only where two would otherwise meet.
    """
    if not secret:
        raise ValueError("surrogates need a secret key")
    columns = [c for c in df.columns if c != "n_replaced"]
    again = redrawn(df, text, secret)
    attempts = F.lit(None).cast("map<string,int>")
    out = df.select(*[f"`{c}`" for c in columns])
    if not again.isEmpty():
        # few texts have an entity whose first surrogate was taken; they are told by their digest
        digest = F.md5(F.col(text).cast("binary"))
        hit = occurring(df.select(digest.alias("_digest"), text), text, "_digest").distinct().join(again, ["kind", "key"])
        own = hit.groupBy("_digest").agg(F.map_from_entries(F.collect_set(F.struct(F.concat_ws(":", "kind", "key"), "attempt"))).alias("_attempts"))
        out = out.withColumn("_digest", digest).join(own, "_digest", "left")
        attempts = F.col("_attempts")

    out = out.withColumn("_names", names_in(F.col(text)))
    # what the text also has in small letters, such as young, is a common word
    common = lambda n: F.regexp(F.col(text), F.concat(F.lit(ALONE), n["key"], F.lit(r"(?!\p{L})")))
    out = out.withColumn("_names", F.when(F.size("_names") > 0, F.filter("_names", lambda n: ~common(n))))
    named = F.size("_names") > 0

    def is_word(entity: Column) -> Column:
        return ~entity.rlike(r"[^\p{L}'’-]")

    def mentioned(word: Column) -> Column:
        """The name that a word repeats, or null."""
        return F.get(F.filter("_names", lambda n: n["key"] == F.lower(word)), F.lit(0))

    def new(kind: Column, raw: Column, key: Column) -> Column:
        attempt = F.coalesce(F.try_element_at(attempts, F.concat_ws(":", kind, key)), F.lit(0))
        return spelled(kind, raw, surrogate_key(kind, key, attempt, secret))

    def replaced(entity: Column) -> Column:
        whole = parts_of(entity)
        return F.concat(whole["lead"], F.array_join(F.transform(whole["parts"], lambda p: new(p["kind"], p["raw"], p["key"])), " "), whole["tail"])

    def rewritten(entity: Column) -> Column:
        again = F.transform(F.array(mentioned(entity)), lambda n: F.when(n.isNull(), entity).otherwise(new(n["kind"], entity, n["key"])))
        return F.when(is_word(entity), again[0]).otherwise(replaced(entity))

    out = out.withColumn("_found", F.when(named, F.regexp_extract_all(F.col(text), F.lit(WITH_WORDS), F.lit(0))).otherwise(entities(F.col(text))))
    between = F.when(named, F.split(F.col(text), WITH_WORDS, -1)).otherwise(F.split(F.col(text), PATTERN, -1))
    changed = F.array_join(F.zip_with(between, F.transform("_found", rewritten), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    out = out.withColumn(text, F.when(F.size("_found") > 0, changed).otherwise(F.col(text)))
    n_replaced = F.size(F.filter("_found", lambda e: ~is_word(e) | mentioned(e).isNotNull()))
    return out.select(*[f"`{c}`" for c in columns], F.when(F.size("_found") > 0, n_replaced).otherwise(0).alias("n_replaced"))
