"""Replace personal data by keyed pseudonyms of the same format."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.tables import table

ROUNDS = 8
DEMO_KEY = "replace-this-key"
#: The Spark setting that holds the secret key of pseudonyms.
KEY_SETTING = "spark.ticketlens.pseudonymKey"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What is looked for, first match first: what may not stand before it, the
#: value, and what may not follow.  Cards and dates are checked afterwards.
PATTERNS = {
    "email": (r"(?<![\p{L}\p{N}_.+%-])",
              r"[\p{L}\p{N}_.+%-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.[A-Za-z]{2,}", ""),
    "access key": (r"(?<![A-Za-z0-9])", r"AKIA[0-9A-Z]{16}", r"(?![0-9A-Za-z])"),
    "hex secret": (r"(?<![0-9A-Za-z])", r"(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})", r"(?![0-9A-Za-z])"),
    "password": (r"(?<=(?:password|PASSWORD|Password|passwd|pwd)[=:])", r"[^\s\"'!%&$#*]+", ""),
    "ip": (r"(?<![\w.])", rf"{_OCTET}(?:\.{_OCTET}){{3}}", r"(?!\w|\.\d)"),
    "phone": (r"(?<![\w+])", r"(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}"
              r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})", r"(?![\w-])"),
    "card": (r"(?<![\w.-])", r"(?:\d{13,19}|\d{4}(?:-\d{4}){3}|\d{4}(?: \d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})", r"(?![\w-])"),
    "date": (r"(?<![\w./-])", r"(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})", r"(?![\w/-]|\.\d)"),
}
_ANY = "|".join("".join(parts) for parts in PATTERNS.values())
#: Formats that a date may have, and the days that are permuted: 1900-01-01 and 72,899 more.
DATES = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy")
_SIDE = 270


def secret_key(spark: SparkSession) -> str:
    """The key that KEY_SETTING names.  Without one, a published demo key is used
    and a warning logged: whoever knows the key can undo the pseudonyms."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning("%s is unset; pseudonyms use the demo key and can be undone", KEY_SETTING)
    return key or DEMO_KEY


def _noise(key: str, n: Column, *parts: Column) -> Column:
    """A keyed 32-bit number for a round and what it depends on."""
    text = F.concat_ws("|", F.lit(key), n.cast("string"), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")


def _feistel(left: Column, right: Column, turn: Callable[[Column, Column, Column], Column], out) -> Column:
    """Eight rounds: each half is turned by an amount that the other half and
    the key decide, which can be undone, so different values stay different."""
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.alias("l"), right.alias("r")),
                       lambda s, n: F.struct(s["r"].alias("l"), turn(s["l"], n, s["r"]).alias("r")), out)


def permute_text(value: Column, key: str, hexadecimal: bool = False) -> Column:
    """Digits become digits and letters a-z, A-Z letters of their case (a-f when
    `hexadecimal`); everything else stays where it is."""
    letters = 6 if hexadecimal else 26

    def turn(half: Column, n: Column, other: Column) -> Column:
        def char(c: Column, i: Column) -> Column:
            def within(first: str, size: int) -> Column:
                return F.char(F.pmod(F.ascii(c) - ord(first) + _noise(key, n, i, other), F.lit(size)) + ord(first))
            return (F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", letters))
                    .when(c.between("A", "Z"), within("A", letters)).otherwise(c))
        return F.array_join(F.transform(F.split(half, ""), char), "")

    cut = F.floor(F.length(value) / 2).cast("int")
    return _feistel(F.substr(value, F.lit(1), cut), F.substr(value, cut + 1), turn, lambda s: F.concat(s["l"], s["r"]))


def _permute_pair(left: Column, right: Column, size: int, key: str, out) -> Column:
    return _feistel(left.cast("long"), right.cast("long"),
                    lambda half, n, other: F.pmod(half + _noise(key, n, other), F.lit(size)), out)


def _email(v: Column, key: str) -> Column:
    """The address but for its top-level domain."""
    tail = F.regexp_extract(v, r"\.[A-Za-z]+$", 0)
    return F.concat(permute_text(F.substr(v, F.lit(1), F.length(v) - F.length(tail)), key), tail)


def _ip(v: Column, key: str) -> Column:
    o = F.transform(F.split(v, r"\."), lambda x: x.cast("int"))
    return _permute_pair(o[0] * 256 + o[1], o[2] * 256 + o[3], 65536, key, lambda s: F.concat_ws(
        ".", *[F.floor(s[h] / 256).cast("string") if high else (s[h] % 256).cast("string")
               for h in "lr" for high in (True, False)]))


def _digits(v: Column) -> Column:
    return F.regexp_replace(v, r"\D", "")


def _written_like(v: Column, digits: Column) -> Column:
    """`digits` with the spaces, hyphens and brackets of `v`, which has as many."""
    def char(c: Column, i: Column) -> Column:
        return F.when(c.between("0", "9"), F.substr(digits, F.length(_digits(F.substr(v, F.lit(1), i))) + 1, F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.split(v, ""), char), "")


def _phone(v: Column, key: str) -> Column:
    """The number after its country code, however it is written."""
    code = F.regexp_extract(v, r"^\+\d{1,3}(?=[ .(-])", 0)
    number = F.substr(v, F.length(code) + 1)
    return F.concat(code, _written_like(number, permute_text(_digits(number), key)))


def _valid(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(v: Column, key: str) -> Column:
    """All digits but the last, then the last that makes the number valid again."""
    digits = _digits(v)
    body = permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    last = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: _valid(F.concat(body, d.cast("string"))))[0]
    return F.when(_valid(digits), _written_like(v, F.concat(body, last.cast("string")))).otherwise(v)


def _date(v: Column, key: str) -> Column:
    """Another day in the same format.

    A date with slashes is month-first only if it cannot be day-first, that is
    after the 12th.  Such a day is permuted until it falls after a 12th again,
    so it stays one of its kind and never meets the pseudonym of another date.
    """
    first = F.lit("1900-01-01").cast("date")

    def date(day: Column) -> Column:
        return F.date_add(first, day.cast("int"))

    def permuted(day: Column) -> Column:
        return _permute_pair(F.floor(day / _SIDE), day % _SIDE, _SIDE, key, lambda s: s["l"] * _SIDE + s["r"])

    out = v
    for form in reversed(DATES):
        day = F.datediff(F.try_to_timestamp(v, F.lit(form)).cast("date"), first)
        moved = permuted(day)
        if form == "MM/dd/yyyy":  # two in five days miss, so 64 turns are never used up
            moved = F.aggregate(F.sequence(F.lit(1), F.lit(64)), moved,
                                lambda x, _: F.when(F.dayofmonth(date(x)) > 12, x).otherwise(permuted(x)))
        out = F.when(day.between(0, _SIDE * _SIDE - 1), F.date_format(date(moved), form)).otherwise(out)
    return out


def _pseudonym(v: Column, key: str) -> Column:
    def is_a(kind: str) -> Column:
        return v.rlike(f"^{PATTERNS[kind][1]}$")

    return (F.when(is_a("email"), _email(v, key))
            .when(is_a("access key"), F.concat(F.lit("AKIA"), permute_text(F.substr(v, F.lit(5)), key)))
            .when(is_a("hex secret"), permute_text(v, key, hexadecimal=True))
            .when(is_a("ip"), _ip(v, key)).when(is_a("phone"), _phone(v, key))
            .when(is_a("card"), _card(v, key)).when(is_a("date"), _date(v, key))
            .otherwise(permute_text(v, key)))


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in `text`, in place; all else stays as it is.

    Replaced are e-mail addresses, phone numbers, IPv4 addresses, card numbers
    with a valid check digit, valid dates from 1900 to mid-2099, access keys,
    hexadecimal secrets and passwords.  Each becomes another value of the same
    format, decided by `key` alone: equal values get equal pseudonyms in all
    documents, and different values of a format different ones.  Spaces, hyphens
    and brackets in a card or phone number make no other value of it.  Numbers
    that fail their check stay.  Null stays null, empty stays empty; every row and
    every other column is returned unchanged.
    """
    value = F.col(text)
    found = F.transform(F.regexp_extract_all(value, F.lit(_ANY), F.lit(0)), lambda v: _pseudonym(v, key))
    woven = F.array_join(F.zip_with(F.split(value, _ANY, -1), found,
                                    lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")
    return docs.withColumn(text, F.when(value.rlike("[0-9@=:]") & value.rlike(_ANY), woven).otherwise(value))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced, and whether anything was."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", F.xxhash64("text").alias("before"))
    return pseudonymize(docs, secret_key(spark)).select(
        "doc_id", "text", (F.xxhash64("text") != F.col("before")).alias("changed"))
