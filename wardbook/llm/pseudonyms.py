"""Personal numbers, dates and addresses replaced by keyed pseudonyms of the same format.

A found value is taken apart into small numbers, each with its own range: digits,
letters, the bytes of an IP address, a day within 400 years.  A Feistel network
permutes them, so that every valid value becomes another valid value of its kind,
equal values get equal pseudonyms in all documents, and whoever has the key can
turn them back.  Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY = "1800-01-01"
DAY_RANGES = (189, 773)  # their product is the number of days in 400 years

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP = rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\w)"
DATE = (r"(?:(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4})(?![\w-])"
        r"|(?<![\w./-])\d\d/\d\d/\d{4}(?![\w/-]))")
PHONE = r"(?<![\w+(])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
ABROAD = r"(?<![\w+])\+[2-9]\d{0,2}[ .-]?\d(?:[ .-]?\d){6,11}(?!\w)"
SOCIAL = r"(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-])"
_FOURS = r"\d{4}(?:[ -]\d{4}){3}(?!\d)"
_NEXT = rf"(?!{IP}|{DATE}|{PHONE}|{_FOURS}|\d{{14,19}}(?!\d))"  # a group of digits that starts another value
CARD = rf"(?<![\w.-])(?:{_FOURS}(?:[ -]{_NEXT}\d{{1,3}})?|\d(?:\d|[ -]{_NEXT}\d){{12,18}})(?!\w)"
CARD_DIGITS = range(13, 20)
MOST_WALKS = 100
ANY = rf"(?<!\w)(?:{EMAIL}|(?=[\d+(])(?:{IP}|{DATE}|{PHONE}|{ABROAD}|{SOCIAL}|{CARD}))"  # most places in a text fail at once


def _number(text: Column) -> Column:
    return text.cast("bigint")


def permuted(values: Column, ranges: Column, key: str, kind: str, back: bool = False) -> Column:
    """Permute an array of numbers, each from 0 to below its range, with a keyed Feistel network.

    In turn, the numbers at even or at odd places are shifted by amounts that
    depend on the key and on all the others, which leaves each in its range.
    """
    def one_round(state: Column, turn: Column) -> Column:
        others = F.array_join(F.filter(state, lambda x, i: i % 2 != turn % 2), ",")

        def shifted(x: Column, i: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), F.size(state), turn, i, others), 256)
            amount = _number(F.conv(F.substring(digest, 1, 15), 16, 10))
            moved = x - amount % F.get(ranges, i) if back else x + amount
            return F.when(i % 2 == turn % 2, F.pmod(moved, F.get(ranges, i))).otherwise(x)

        return F.transform(state, shifted)

    turns = F.array(*(F.lit(r) for r in (reversed(range(ROUNDS)) if back else range(ROUNDS))))
    return F.aggregate(turns, values, one_round)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _filled(template: Column, pattern: str, symbols: Column) -> Column:
    """``template`` with its characters that match ``pattern`` replaced by ``symbols`` in turn."""
    places = F.filter(F.sequence(F.lit(1), F.char_length(template)), lambda i: template.substr(i, F.lit(1)).rlike(pattern))
    return _bound(F.struct(places.alias("places"), symbols.alias("symbols")), lambda new: F.array_join(F.transform(
        _characters(template), lambda c, i: F.when(c.rlike(pattern), F.get(
            new["symbols"], F.array_position(new["places"], (i + 1).cast("int")).cast("int") - 1)).otherwise(c)), ""))


def _digits(text: Column) -> Column:
    return F.transform(_characters(F.regexp_replace(text, r"\D", "")), _number)


def _card_in(text: Column) -> Column:
    """The shortest start of ``text`` that ends with a group of digits and has a right check digit, or null."""
    starts = F.array(*(F.regexp_extract(text, rf"^(\d(?:[ -]?\d){{{n - 1}}})(?!\d)", 1) for n in CARD_DIGITS))
    return F.get(F.filter(starts, lambda c: (c != "") & F.call_function("luhn_check", F.regexp_replace(c, r"\D", ""))), F.lit(0))


def _other_card(card: Column, key: str, back: bool) -> Column:
    digits = F.regexp_replace(card, r"\D", "")
    inner = _digits(digits.substr(F.lit(2), F.char_length(digits) - 2))
    body = F.concat(digits.substr(1, 1), F.array_join(permuted(inner, F.transform(inner, lambda _: F.lit(10)), key, "card", back), ""))
    whole = _bound(body, lambda body: F.get(F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))),
        lambda number: F.call_function("luhn_check", number)), F.lit(0)))
    return _filled(card, r"\d", _characters(whole))


def card_pseudonym(text: Column, key: str, back: bool = False) -> Column:
    """Keeps the first digit and recomputes the check digit; numbers with a wrong one stay as they are.

    Groups of digits behind the card, such as a security code, stay too.  A
    number whose own first groups would pass for a card is permuted again, so
    that the way back finds the same digits.
    """
    def walked(card: Column) -> Column:
        def step(state: Column, _: Column) -> Column:
            return F.when(state["done"], state).otherwise(_bound(_other_card(state["card"], key, back), lambda new: F.struct(
                new.alias("card"), (_card_in(new) == new).alias("done"))))

        start = F.struct(card.alias("card"), F.lit(False).alias("done"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_WALKS)), start, step, lambda state: state["card"])

    return _bound(_card_in(text), lambda card: F.when(card.isNull(), text).otherwise(
        F.concat(walked(card), text.substr(F.char_length(card) + 1, F.char_length(text)))))


def phone_pseudonym(phone: Column, key: str, back: bool = False) -> Column:
    """Keeps the country code and permutes the ten digits behind it."""
    digits = F.regexp_replace(phone, r"\D", "")
    own = _digits(F.right(digits, F.lit(10)))
    national = F.array_join(permuted(own, F.transform(own, lambda _: F.lit(10)), key, "phone", back), "")
    whole = F.concat(digits.substr(F.lit(1), F.char_length(digits) - 10), national)
    return _filled(phone, r"\d", _characters(whole))


def numbered_pseudonym(value: Column, key: str, back: bool = False) -> Column:
    """Permutes the digits of a number from another country, behind its code, or of a social security number."""
    code = F.regexp_extract(value, r"^\+(?:\d{1,3}(?=[ .-])|\d\d)", 0)
    rest = value.substr(F.char_length(code) + 1, F.char_length(value))
    digits = _digits(rest)
    moved = permuted(digits, F.transform(digits, lambda _: F.lit(10)), key, "number", back)
    return F.concat(code, _filled(rest, r"\d", F.transform(moved, lambda d: d.cast("string"))))


def ip_pseudonym(address: Column, key: str, back: bool = False) -> Column:
    octets = F.transform(F.split(address, r"\."), _number)
    return F.array_join(permuted(octets, F.transform(octets, lambda _: F.lit(256)), key, "ip", back), ".")


def date_pseudonym(date: Column, key: str, back: bool = False) -> Column:
    """Another day of the years 1800 to 2199; days that don't exist or lie outside stay as they are.

    With slashes the month comes first, unless the first number is no month.  Such dates only become others
    of which that is true as well, so that the way back reads them in the same way.
    """
    first, second, year = date.substr(1, 2), date.substr(4, 2), date.substr(7, 4)
    iso, dots = date.contains("-"), date.contains(".")
    day_first = date.contains("/") & (first > "12")
    pattern = F.when(iso, "yyyy-MM-dd").when(dots, "dd.MM.yyyy").when(day_first, "dd/MM/yyyy").otherwise("MM/dd/yyyy")
    text = F.when(iso, date).when(dots | day_first, F.concat_ws("-", year, second, first)).otherwise(F.concat_ws("-", year, first, second))
    start, (high, low) = F.lit(FIRST_DAY).cast("date"), DAY_RANGES
    day = F.datediff(text.try_cast("date"), start)

    def step(state: Column, _: Column) -> Column:
        moved = permuted(F.array(_number(F.floor(state["day"] / low)), _number(state["day"] % low)), F.array(F.lit(high), F.lit(low)),
                         key, "date", back)
        return F.when(state["done"], state).otherwise(_bound(moved, lambda m: _bound(
            (F.get(m, F.lit(0)) * low + F.get(m, F.lit(1))).cast("int"),
            lambda new: F.struct(new.alias("day"), (~day_first | (F.dayofmonth(F.date_add(start, new)) > 12)).alias("done")))))

    new = F.aggregate(F.sequence(F.lit(1), F.lit(MOST_WALKS)), F.struct(day.alias("day"), F.lit(False).alias("done")), step,
                      lambda state: F.date_add(start, state["day"]))
    written = F.when(pattern == "yyyy-MM-dd", F.date_format(new, "yyyy-MM-dd"))
    for other in ("dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy"):
        written = written.when(pattern == other, F.date_format(new, other))
    return F.when((day >= 0) & (day < high * low), written).otherwise(date)


def email_pseudonym(email: Column, key: str, back: bool = False) -> Column:
    """Permutes the letters and digits before the ``@``; their kinds and the domain stay."""
    name = F.substring_index(email, "@", 1)
    signs = F.filter(_characters(name), lambda c: c.rlike("[A-Za-z0-9]"))
    start = lambda c: F.when(c.rlike("[0-9]"), 48).when(c.rlike("[A-Z]"), 65).otherwise(97)
    ranges = F.transform(signs, lambda c: F.when(c.rlike("[0-9]"), 10).otherwise(26))
    moved = permuted(F.transform(signs, lambda c: _number(F.ascii(c) - start(c))), ranges, key, "email", back)
    new = F.zip_with(moved, signs, lambda x, c: F.char(x + start(c)))
    return F.concat(_filled(name, "[A-Za-z0-9]", new), F.lit("@"), F.substring_index(email, "@", -1))


def pseudonym(value: Column, key: str, back: bool = False) -> Column:
    """Pseudonym of one value found by ``ANY``, or with ``back`` the value of a pseudonym."""
    kinds = [(EMAIL, email_pseudonym), (IP, ip_pseudonym), (DATE, date_pseudonym), (PHONE, phone_pseudonym), (ABROAD, numbered_pseudonym),
             (SOCIAL, numbered_pseudonym)]
    chosen = None
    for pattern, function in kinds:
        match = value.rlike(f"^(?:{pattern})$")
        chosen = F.when(match, function(value, key, back)) if chosen is None else chosen.when(match, function(value, key, back))
    return chosen.otherwise(card_pseudonym(value, key, back))


def pseudonymised(text: Column, key: str, back: bool = False) -> Column:
    """``text`` with all its personal values replaced; a null stays null, and clean texts stay as they are."""
    new = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key, back))
    pieces = F.zip_with(F.split(text, ANY, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(text.rlike(ANY), F.array_join(pieces, "")).otherwise(text)


def with_pseudonyms(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal values in ``text_col`` replaced by pseudonyms; all rows and columns stay."""
    return docs.withColumn(text_col, pseudonymised(F.col(text_col).cast("string"), key))


def pseudonym_key(spark) -> str:
    """The secret that ``spark.wardbook.pseudonym.key`` holds; without it, a public one that protects nothing."""
    return spark.conf.get("spark.wardbook.pseudonym.key", "not a secret")


def pseudonymised_documents(spark, base_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal values."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return with_pseudonyms(docs, pseudonym_key(spark))
