"""Replaces personal numbers, dates and addresses by pseudonyms of the same format.

Each value is validated (check digit, octet range, calendar) and then permuted within its
format by a keyed Feistel network, in DataFrame expressions only. The mapping is one to one:
equal values get equal pseudonyms in all documents, different values different ones, and
whoever holds the key can undo it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Month names in English (full and short), German, French and Spanish.
MONTHS = [names.split() for names in (
    "January February March April May June July August September October November December",
    "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec",
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember",
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre")]
MONTH = "(?:" + "|".join(sorted({name for names in MONTHS for name in names}, key=lambda name: (-len(name), name))) + ")"
YEAR, DAY = "(?:1[89]|2[01])[0-9]{2}", "(?:0?[1-9]|[12][0-9]|3[01])"
# Country calling codes of one and two digits; all others have three.
COUNTRY = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Values that are looked for, in order of preference at the same place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "address": rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?![0-9]|\.[0-9])",
    "date": (r"(?<![0-9./-])(?:" + "|".join(f"{YEAR}{gap}{DAY}{gap}{DAY}|{DAY}{gap}{DAY}{gap}{YEAR}" for gap in ("-", "/", r"\."))
             + r")(?![0-9]|[./-][0-9])"
             rf"|(?<![\p{{L}}0-9]){MONTH}\.? {DAY}(?:st|nd|rd|th)?,? {YEAR}(?![0-9])"
             rf"|(?<![\p{{L}}0-9]){DAY}(?:\.|st|nd|rd|th|er)? (?:de )?{MONTH}\.?,?(?: de)? {YEAR}(?![0-9])"),
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?(?<![A-Za-z0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![A-Za-z0-9])"
             r"|(?<![A-Za-z0-9+])\+[1-9](?:[0-9]{7,14}|(?:[ .()/-]{0,2}[0-9]){7,14})(?![A-Za-z0-9])",
    "social": r"(?<![A-Za-z0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9-])",
    "card": r"(?<![A-Za-z0-9])[0-9](?:[ -]?[0-9]){12,18}(?![A-Za-z0-9])",
}
ANY = "|".join(PATTERNS.values())

# The calendar repeats after 400 years, which have 189 * 773 days.
FIRST_DAY = "1800-01-01"
DAY_PARTS = (189, 773)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Computes ``value`` once and uses it several times, inside an expression."""
    return F.transform(F.array(value), use)[0]


def feistel(values: Column, sizes: Column, key: str, kind: str, undo: bool = False) -> Column:
    """Permutes an array of numbers, each of which stays below its entry in ``sizes``.

    Each round adds a keyed digest of one half of the array to the other half.
    """
    def halves(numbers: Column) -> tuple[Column, Column]:
        cut = F.floor(F.size(numbers) / 2).cast("int")
        return F.slice(numbers, F.lit(1), cut), F.slice(numbers, cut + 1, F.size(numbers) - cut)

    def shifted(target: Column, limits: Column, other: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws(",", F.lit(key), F.lit(kind), turn.cast("string"), F.size(target).cast("string"),
                                    other.cast("array<string>")), 256)

        def shift(known: Column) -> Column:
            steps = F.transform(target, lambda _, i: F.conv(F.substring(known, i % 16 * 4 + 1, F.lit(4)), 16, 10)
                                .cast("int"))
            moved = F.zip_with(target, steps, lambda a, b: a - b if undo else a + b)
            return F.zip_with(moved, limits, lambda a, limit: F.pmod(a, limit))

        return let(digest, shift)

    def step(state: Column, turn: Column) -> Column:
        a, ra, b, rb = (state[name] for name in ("a", "ra", "b", "rb"))
        if undo:
            return F.struct(shifted(b, rb, a, turn).alias("a"), rb.alias("ra"), a.alias("b"), ra.alias("rb"))
        return F.struct(b.alias("a"), rb.alias("ra"), shifted(a, ra, b, turn).alias("b"), ra.alias("rb"))

    (a, b), (ra, rb) = halves(values), halves(sizes)
    turns = F.array(*map(F.lit, reversed(range(ROUNDS)) if undo else range(ROUNDS)))
    return F.aggregate(turns, F.struct(a.alias("a"), ra.alias("ra"), b.alias("b"), rb.alias("rb")), step,
                       lambda state: F.concat(state["a"], state["b"]))


def permute_characters(text: Column, key: str, kind: str, undo: bool = False) -> Column:
    """Permutes a string so that digits, small and capital letters stay such; others stay."""
    def build(letters: Column) -> Column:
        alphabets = F.transform(letters, lambda c: F.when(F.instr(F.lit(DIGITS), c) > 0, DIGITS)
                                .when(F.instr(F.lit(LOWER), c) > 0, LOWER)
                                .when(F.instr(F.lit(UPPER), c) > 0, UPPER).otherwise(c))
        places = F.zip_with(letters, alphabets, lambda c, alphabet: F.instr(alphabet, c) - 1)
        permuted = feistel(places, F.transform(alphabets, F.length), key, kind, undo)
        return F.array_join(F.zip_with(permuted, alphabets, lambda i, alphabet: F.substring(alphabet, i + 1, F.lit(1))), "")

    return let(F.split(text, ""), build)


def check_digit(digits: Column) -> Column:
    """Luhn check digit that belongs behind ``digits``."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, F.floor(c.cast("int") / 5).cast("int") + c.cast("int") * 2 % 10).otherwise(c.cast("int")))
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda total, x: total + x), F.lit(10)).cast("string")


def permute_digits(value: Column, key: str, kind: str, undo: bool, head: Column | None = None,
                   checked: bool = False) -> Column:
    """Permutes the digits of a value and leaves its other characters in place.

    The digits of ``head``, with which the value begins, stay. With ``checked`` the last digit
    is computed anew. The same digits map alike however they are grouped.
    """
    head = F.lit("") if head is None else head

    def build(digits: Column) -> Column:
        size = F.length(digits)
        body = F.left(digits, size - 1) if checked else F.right(digits, size - F.length(head))
        changed = permute_characters(body, key, kind, undo)
        return let(F.concat(head, changed, check_digit(changed)) if checked else F.concat(head, changed), refill)

    def refill(changed: Column) -> Column:
        return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
            c.between("0", "9"), F.substring(changed, F.length(F.regexp_replace(F.left(value, i + 1), "[^0-9]", "")),
                                             F.lit(1))).otherwise(c)), "")

    return let(F.regexp_replace(value, "[^0-9]", ""), build)


def move_day(day: Column, key: str, undo: bool) -> Column:
    """Permutes a number of days since FIRST_DAY among the days up to the twelfth of a month, or
    among the later ones, so that day and month of a written date stay as easy to tell apart."""
    def once(known: Column) -> Column:
        parts = F.array(F.floor(known / DAY_PARTS[1]).cast("int"), (known % DAY_PARTS[1]).cast("int"))
        return let(feistel(parts, F.array(*map(F.lit, DAY_PARTS)), key, "date", undo),
                   lambda moved: moved[0] * DAY_PARTS[1] + moved[1])

    def late(known: Column) -> Column:
        return F.dayofmonth(F.date_add(F.lit(FIRST_DAY).cast("date"), known)) > 12

    # Walks on until the day is of the same sort; far fewer steps than these are ever needed.
    return let(day, lambda known: F.aggregate(F.sequence(F.lit(1), F.lit(150)), once(known), lambda moved, _: F.when(
        late(moved) == late(known), moved).otherwise(once(moved))))


def move_date(value: Column, key: str, undo: bool) -> Column:
    """The pseudonym of a date in the same spelling; null for a date that does not exist.

    Of two numbers before a year the first is the day, unless only the second can be.
    """
    name = F.regexp_extract(value, MONTH, 0)
    names = F.get(F.filter(F.array(*[F.array(*map(F.lit, names)) for names in MONTHS]),
                           lambda names: F.array_contains(names, name)), F.lit(0))

    def build(numbers: Column) -> Column:
        first, second, third = (F.get(numbers, F.lit(i)) for i in range(3))
        named, year_first = name != "", F.length(first) == 4
        month_first = (first.cast("int") <= 12) & (second.cast("int") > 12)
        parts = (F.when(named, F.array(second, F.array_position(names, name).cast("string"), first))
                 .when(year_first, F.array(first, second, third))
                 .when(month_first, F.array(third, first, second)).otherwise(F.array(third, second, first)))
        start = F.lit(FIRST_DAY).cast("date")
        day = F.date_diff(F.try_to_date(F.array_join(parts, "-"), "y-M-d"), start)
        padded = F.when(named, first.startswith("0")).otherwise(~F.exists(numbers, lambda n: F.length(n) == 1))

        def write(date: Column) -> Column:
            year = F.date_format(date, "yyyy")
            month, day = (F.when(padded, F.date_format(date, form * 2)).otherwise(F.date_format(date, form)) for form in "Md")
            spelled = F.regexp_replace(F.regexp_replace(value, F.lit("(?<![0-9])[0-9]{1,2}(?![0-9])"), day), F.lit("[0-9]{4}"), year)
            order = (F.when(year_first, F.array(year, month, day)).when(month_first, F.array(month, day, year))
                     .otherwise(F.array(day, month, year)))
            return (F.when(named, F.replace(spelled, name, F.get(names, F.month(date) - 1)))
                    .otherwise(F.array_join(F.transform(order, lambda part, i: F.when(i == 0, part).otherwise(
                        F.concat(F.regexp_extract(value, "[./-]", 0), part))), "")))

        return F.when(day.isNotNull(), let(F.date_add(start, move_day(day, key, undo)), write))

    return let(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)), build)


def pseudonym(value: Column, key: str, undo: bool = False) -> Column:
    """The pseudonym of a value that matches one of PATTERNS; an invalid value stays."""
    def is_kind(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    octets = feistel(F.split(value, r"\.").cast("array<int>"), F.array(*[F.lit(256)] * 4), key, "address", undo)
    digits = F.regexp_replace(value, "[^0-9]", "")
    country = F.when(value.startswith("+"), F.regexp_extract(digits, f"^(?:{COUNTRY})", 0)).otherwise("")
    valid_card = check_digit(F.left(digits, F.length(digits) - 1)) == F.right(digits, F.lit(1))
    return (F.when(value.contains("@"), F.concat(permute_characters(F.substring_index(value, "@", 1), key, "email", undo),
                                                 F.lit("@"), F.substring_index(value, "@", -1)))
            .when(is_kind("address"), F.array_join(octets.cast("array<string>"), "."))
            .when(is_kind("date"), F.coalesce(move_date(value, key, undo), value))
            .when(is_kind("phone"), permute_digits(value, key, "phone", undo, head=country))
            .when(is_kind("social"), permute_digits(value, key, "social", undo))
            .when(valid_card, permute_digits(value, key, "card", undo, checked=True))
            .otherwise(value))


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text",
                 undo: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, the text with pseudonyms, n_replaced.

    ``undo`` with the same key restores the original values. Their spelling comes back too, but
    for two cases: a date with one-digit numbers can gain leading zeros, and a short month name
    can become a full one. A null text stays null and has no replacement; a very long text is
    searched whole. Null ids and repeated rows are passed through; other columns are ignored. An
    empty table gives an empty result.
    """
    found = (docs.select(F.col(id_col), F.col(text_col).alias("_text"))
             # Most texts have neither a digit nor an address and skip the longer search.
             .withColumn("_found", F.when(F.col("_text").rlike("[0-9@]"), F.regexp_extract_all("_text", F.lit(ANY), F.lit(0)))
                         .otherwise(F.array().cast("array<string>")))
             .withColumn("_new", F.transform("_found", lambda value: pseudonym(value, key, undo))))
    gaps = let(F.split("_text", ANY, -1), lambda gaps: F.concat(
        F.array_join(F.zip_with(F.slice(gaps, 1, F.size("_new")), "_new", lambda gap, new: F.concat(gap, new)), ""), F.element_at(gaps, -1)))
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda old, new: old != new), lambda differs: differs))
    return found.select(F.col(id_col), F.when(F.size("_new") > 0, gaps).otherwise(F.col("_text")).alias(text_col),
                        F.greatest(changed, F.lit(0)).cast("long").alias("n_replaced"))


def document_pseudonyms(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """All documents with personal values replaced. The key comes from the argument or the
    setting ``spark.cinerank.pseudonymKey``; without either the pseudonyms are no secret."""
    key = key or spark.conf.get("spark.cinerank.pseudonymKey", "public example key")
    return pseudonymise(spark.read.parquet(f"{root}/documents.parquet"), key)
