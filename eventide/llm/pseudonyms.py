"""Format-preserving pseudonyms for personal data, as Spark expressions only.

Card and bank account numbers, phone and US social security numbers, IP and mail
addresses, dates and hexadecimal secrets are found by pattern and validated: card
and account numbers by their check digits, a date by the calendar, an address by its ranges. Each is then permuted within
its own format by a keyed Feistel network, so a card number becomes another
valid card number. The permutation depends on the key and the value alone:
equal values stay linked across documents, and different ones stay apart.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.quality_rules import let
from eventide.tables import read_table

ROUNDS = 6

_MAIL = r"[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IP = rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"
_DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?!\d)"
_PHONE = (r"(?:\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d\d[ .-]?\d(?:[ .-]\d\d){4}"
          r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\d)")
_CARD = r"(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
_SECRET = r"[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])"
_SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?!\d)"
_IBAN = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
#: A full stop or hyphen may stand before a value, as in "Tel.+49 30 ...", unless it continues a number.
PERSONAL = rf"(?<![A-Za-z0-9_%+])(?<![0-9][.-])(?:{_MAIL}|{_SECRET}|{_IBAN}|{_IP}|{_DATE}|{_SOCIAL}|{_PHONE}|{_CARD})"

#: The setting that holds the key.
KEY_SETTING = "spark.eventide.pseudonymKey"

#: Dates are permuted among the 270 x 270 days from this one on, up to August 2099.
FIRST_DAY, DAY_SIDE = "1900-01-01", 270


def _noise(key: str, label: str, step: Column, value: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the kind of value, the round and one half of the value."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(label), step.cast("string"), value.cast("string")), 256)


def _number(hexadecimal: Column) -> Column:
    return F.conv(hexadecimal, 16, 10).cast("long")


def permute_pair(a: Column, b: Column, size_a: int, size_b: int, key: str, label: str) -> Column:
    """A keyed permutation of the pairs (a, b) with a below ``size_a`` and b below ``size_b``."""
    def turn(s: Column, i: Column) -> Column:
        a_next = (s["a"] + _number(F.substring(_noise(key, label, i, s["b"]), 1, 12))) % size_a
        b_next = (s["b"] + _number(F.substring(_noise(key, label, i, s["a"]), 1, 12))) % size_b
        return F.when(i % 2 == 1, F.struct(a_next.alias("a"), s["b"].alias("b"))).otherwise(F.struct(s["a"].alias("a"), b_next.alias("b")))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_symbols(value: Column, key: str, label: str, letters: int = 26) -> Column:
    """A keyed permutation of the strings of one format: digits stay digits, letters letters of their case.

    Only the first ``letters`` letters of the alphabet are used: 6 keeps
    hexadecimal numbers what they are. Everything else stays in its place.
    """
    def shifted(half: Column, noise: Column) -> Column:
        def shift(c: Column, at: Column) -> Column:
            by = _number(F.substr(noise, (2 * at) % 62 + 1, F.lit(2)))

            def among(first: str, size: int) -> Column:
                return F.char(F.lit(ord(first)) + (F.ascii(c) - ord(first) + by) % size)

            return (F.when(c.between("0", "9"), among("0", 10)).when(c.between("a", "z"), among("a", letters))
                    .when(c.between("A", "Z"), among("A", letters)).otherwise(c))

        return F.array_join(F.transform(F.split(half, ""), shift), "")

    def turn(s: Column, i: Column) -> Column:
        left = let(_noise(key, label, i, s["r"]), lambda n: shifted(s["l"], n))
        right = let(_noise(key, label, i, s["l"]), lambda n: shifted(s["r"], n))
        return F.when(i % 2 == 1, F.struct(left.alias("l"), s["r"].alias("r"))).otherwise(F.struct(s["l"].alias("l"), right.alias("r")))

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("l"), F.substr(value, half + 1).alias("r"))
    return let(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn), lambda s: F.concat(s["l"], s["r"]))


def check_sum(number: Column, doubled_first: bool) -> Column:
    """The sum behind a card number's check digit, from the right; other characters are passed over."""
    digits = F.split(F.reverse(F.regexp_replace(number, r"\D", "")), "")

    def weigh(c: Column, i: Column) -> Column:
        v = c.cast("int") * F.when(i % 2 == (0 if doubled_first else 1), 2).otherwise(1)
        return F.when(v > 9, v - 9).otherwise(v)

    return F.aggregate(F.transform(digits, weigh), F.lit(0), lambda a, b: a + b)


def _card(m: Column, key: str) -> Column:
    body = permute_symbols(F.substr(m, F.lit(1), F.length(m) - 1), key, "card")
    renewed = let(body, lambda b: F.concat(b, ((10 - check_sum(b, True) % 10) % 10).cast("string")))
    return F.when(check_sum(m, False) % 10 == 0, renewed).otherwise(m)


def _social(m: Column, key: str) -> Column:
    """A US social security number as another one that can exist."""
    area, group, serial = (F.substring(m, at, n).cast("long") for at, n in ((1, 3), (5, 2), (8, 4)))
    pair = permute_pair(area - 1 - F.when(area > 666, 1).otherwise(0), (group - 1) * 9999 + serial - 1, 898, 99 * 9999, key, "social")
    return let(pair, lambda q: F.format_string(
        "%03d-%02d-%04d", q["a"] + 1 + F.when(q["a"] >= 665, 1).otherwise(0), F.floor(q["b"] / 9999) + 1, q["b"] % 9999 + 1))


def iban_remainder(country: Column, check: Column, account: Column) -> Column:
    """What an account number leaves when divided by 97: 1 if its check digits are right."""
    def add(r: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), r * 10 + F.ascii(c) - 48).when(c == " ", r).otherwise(r * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(F.concat(account, country, check), ""), F.lit(0), add)


def _iban(m: Column, key: str) -> Column:
    country = F.substring(m, 1, 2)
    moved = let(permute_symbols(F.substr(m, F.lit(5)), key, "iban"), lambda a: F.concat(
        country, F.lpad((98 - iban_remainder(country, F.lit("00"), a)).cast("string"), 2, "0"), a))
    return F.when(iban_remainder(country, F.substring(m, 3, 2), F.substr(m, F.lit(5))) == 1, moved).otherwise(m)


def _ip(m: Column, key: str) -> Column:
    def moved(p: Column) -> Column:
        pair = permute_pair(p[0].cast("long") * 256 + p[1].cast("long"), p[2].cast("long") * 256 + p[3].cast("long"), 65536, 65536, key, "ip")
        return let(pair, lambda q: F.concat_ws(".", *[x.cast("long").cast("string") for x in (
            F.floor(q["a"] / 256), q["a"] % 256, F.floor(q["b"] / 256), q["b"] % 256)]))

    return let(F.split(m, r"\."), moved)


def _date(m: Column, key: str) -> Column:
    """Dates as year-month-day or day, month, year; a date that only reads as month, day, year is taken so."""
    def as_date(pattern: str, order: str) -> Column:
        return F.regexp_replace(m, pattern, order).try_cast("date")

    def moved(day: Column, form: str) -> Column:
        n = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        new = let(permute_pair(F.floor(n / DAY_SIDE), n % DAY_SIDE, DAY_SIDE, DAY_SIDE, key, "date"),
                  lambda q: F.date_add(F.lit(FIRST_DAY).cast("date"), (q["a"] * DAY_SIDE + q["b"]).cast("int")))
        return F.when((n >= 0) & (n < DAY_SIDE**2), F.date_format(new, form)).otherwise(m)

    parts = r"^(\d\d)[/.](\d\d)[/.](\d{4})$"
    slashed, dotted = m.contains("/"), m.contains(".")
    iso, day_first, month_first = m.try_cast("date"), as_date(parts, "$3-$2-$1"), as_date(parts, "$3-$1-$2")
    return F.coalesce(
        F.when(~slashed & ~dotted, moved(iso, "yyyy-MM-dd")),
        F.when(slashed & day_first.isNotNull(), moved(day_first, "dd/MM/yyyy")), F.when(dotted, moved(day_first, "dd.MM.yyyy")),
        F.when(slashed, moved(month_first, "MM/dd/yyyy")), m)


def _pseudonym(m: Column, key: str) -> Column:
    def after(prefix: str, kept_end: str = "") -> Column:
        """The value permuted but for what ``prefix`` matches at its start and ``kept_end`` at its end."""
        head, tail = F.regexp_extract(m, prefix, 0), F.regexp_extract(m, kept_end + "$", 0)
        inner = F.substr(m, F.length(head) + 1, F.length(m) - F.length(head) - F.length(tail))
        return F.concat(head, permute_symbols(inner, key, "text"), tail)

    return (F.when(m.contains("@"), after("^", r"\.[A-Za-z]+")).when(m.rlike(f"^{_SECRET}$"), permute_symbols(m, key, "hex", 6))
            .when(m.rlike(f"^{_IBAN}$"), _iban(m, key)).when(m.rlike(f"^{_SOCIAL}$"), _social(m, key)).when(m.rlike(f"^{_IP}$"), _ip(m, key)).when(m.rlike(f"^{_DATE}$"), _date(m, key))
            .when(m.rlike(f"^{_PHONE}$"), after(r"^\+\d{1,3}(?=\D)")).otherwise(_card(m, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The same rows with every personal value in ``text`` replaced by its pseudonym.

    Lengths and all other columns stay as they are; null and empty texts too.
    Numbers that fail validation are no personal data and stay. The key becomes
    part of the query plan: have ``spark.sql.redaction.string.regex`` match it
    where plans are logged.
    """
    found = F.regexp_extract_all(text, F.lit(PERSONAL), 0)

    def replaced(values: Column) -> Column:
        between = F.split(F.col(text), PERSONAL)
        woven = F.zip_with(between, values, lambda t, m: F.concat(t, F.when(m.isNull(), "").otherwise(_pseudonym(m, key))))
        return F.when(F.size(values) > 0, F.array_join(woven, "")).otherwise(F.col(text))

    return docs.withColumn(text, let(found, replaced))


def pseudonym_key(spark: SparkSession) -> str:
    """The key from the session's settings. Where none is set, a new secret one: values then stay linked within this job only."""
    return spark.conf.get(KEY_SETTING, None) or token_hex(32)


def pseudonymised_documents(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced, and whether a text changed."""
    key = key or pseudonym_key(spark)
    docs = read_table(spark, base_dir, "documents")
    return pseudonymise(docs.withColumn("_before", F.xxhash64("text")), key).withColumn(
        "changed", F.xxhash64("text") != F.col("_before")).drop("_before")
