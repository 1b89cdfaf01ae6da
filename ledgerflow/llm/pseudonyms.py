"""Replace personal data by pseudonyms of the same format.

Values are found by pattern and validated: check digits of cards and IBANs,
number plans, octets, real calendar dates. Each valid value goes through a
Feistel network keyed with a secret, a permutation of all values of its
format. The pseudonym is therefore valid too, equal values stay equal in all
documents, and two different values never become the same. Everything is built
from SQL functions; no row moves.
"""

from __future__ import annotations

from calendar import isleap, monthrange
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import free_name

ROUNDS = 8
# Dates of other years stay as they are.
YEARS = range(1800, 2200)

# Characters of an IBAN by country.
IBAN_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
# Digits of a phone number, with the country's, where nearly all numbers of a country have as many.
PHONE_SIZES = {
    10: "45 47 65", 11: "1 7 27 31 33 34 40 41 48 56 61 370 371 386 852", 12: "30 44 52 57 58 90 91 351 380 420 421",
}


def _iban_pattern() -> str:
    """IBANs as long as their country's are; of any length for countries not listed."""
    either = lambda codes: "|".join(codes.split())
    kinds = [rf"(?:{either(c)})\d\d(?: ?[A-Z\d]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z\d]{{{n % 4}}}" if n % 4 else "") for n, c in IBAN_SIZES.items()]
    other = rf"(?!{either(' '.join(IBAN_SIZES.values()))})[A-Z]{{2}}\d\d(?: ?[A-Z\d]{{4}}){{2,7}}(?: ?[A-Z\d]{{1,3}})?"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(kinds)}|{other})"


def _phone_pattern(others: list[str]) -> str:
    """Numbers with a country code, of the country's size if one ends there, else up to 15 digits.

    A value of one of the ``others`` that follows a space is not part of the number.
    """
    digit = r"(?:\)?[ .-]?\(?\d)"
    sized = [rf"(?={'|'.join(codes.split())})\d{digit}{{{n - 1}}}" for n, codes in PHONE_SIZES.items()]
    free = rf"[1-9]{digit}{{7,14}}"
    return rf"\+(?:{'|'.join(sized)}|{free}(?= (?:{'|'.join(others)})(?!\d))|{free})"


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
PATTERNS = {
    "email": r"[\p{L}\d._%+-]{1,64}@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "iban": _iban_pattern(),
    "ip": rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "date": r"\d{4}-\d\d?-\d\d?|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}",
    "ssn": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    "card": r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5}|[1-9]\d{12,18}",
    "us_phone": r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}|\+1[2-9]\d\d[2-9]\d{6}",
}
_SPACED_CARD = r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
PATTERNS["phone"] = _phone_pattern([*(PATTERNS[kind] for kind in ("ip", "date", "ssn", "us_phone")), _SPACED_CARD])


def _anywhere() -> str:
    """One pattern for all kinds, between characters that end a word or number."""
    kinds = [p.replace(r"\1", r"\k<gap>").replace("([ -])", "(?<gap>[ -])") for p in PATTERNS.values()]
    return rf"(?<![\p{{L}}\d_])(?<!\d[.,])(?:{'|'.join(kinds)})(?![\p{{L}}\d_])"


def _keyed(key: Column, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, *(p.cast("string") for p in parts)), 256)


def _rounds(left: Column, right: Column, mix: Callable[[Column, Column, Column, bool], Column], join: Callable[[Column, Column], Column]) -> Column:
    """Feistel rounds: the halves take turns being changed by a keyed function of the other."""
    state = F.struct(left.alias("left"), right.alias("right"))

    def step(s: Column, i: Column) -> Column:
        turn = i % 2 == 0
        return F.struct(
            F.when(turn, mix(s["left"], s["right"], i, True)).otherwise(s["left"]).alias("left"),
            F.when(turn, s["right"]).otherwise(mix(s["right"], s["left"], i, False)).alias("right"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state, step, lambda s: join(s["left"], s["right"]))


def _permute_number(left: Column, right: Column, sizes: tuple[int | Column, int | Column], key: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Permute the pairs (left, right) below ``sizes``; ``join`` makes the result of the new pair."""

    def mix(half: Column, other: Column, i: Column, first: bool) -> Column:
        number = F.conv(F.substring(_keyed(key, i, other), 1, 15), 16, 10).cast("long")
        return (half + number) % F.lit(sizes[0] if first else sizes[1])

    return _rounds(left.cast("long"), right.cast("long"), mix, join)


def _permute_text(text: Column, key: Column) -> Column:
    """Permute texts of 64 characters or fewer: ASCII letters and digits change within their kind and place."""

    def mix(half: Column, other: Column, i: Column, _: bool) -> Column:
        digest = _keyed(key, i, other)

        def shifted(c: Column, k: Column) -> Column:
            by = F.conv(F.substring(digest, 2 * k + 1, F.lit(2)), 16, 10).cast("int")
            turn = lambda first, size: F.char(F.lit(first) + (F.ascii(c) - first + by) % size)
            return F.when(c.between("a", "z"), turn(97, 26)).when(c.between("A", "Z"), turn(65, 26)).when(c.between("0", "9"), turn(48, 10)).otherwise(c)

        return F.array_join(F.transform(F.split(half, ""), shifted), "")

    cut = F.ceil(F.length(text) / 2).cast("int")
    return _rounds(F.substring(text, F.lit(1), cut), F.substring(text, cut + 1, F.length(text)), mix, F.concat)


def _fill(shape: Column, signs: Column) -> Column:
    """``shape`` with its letters and digits replaced by ``signs`` in order; gaps stay."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    take = lambda s, c: F.struct(
        F.concat(s["text"], F.when(c.rlike("[A-Za-z0-9]"), F.substring(signs, s["at"], F.lit(1))).otherwise(c)).alias("text"),
        (s["at"] + c.rlike("[A-Za-z0-9]").cast("int")).alias("at"),
    )
    return F.aggregate(F.split(shape, ""), start, take, lambda s: s["text"])


def _part(text: Column, start: int, size: int) -> Column:
    return F.substring(text, start, size).cast("long")


def _padded(number: Column, size: int) -> Column:
    return F.lpad(number.cast("string"), size, "0")


def _remainder_97(text: Column) -> Column:
    """A text of digits and capitals modulo 97, with A as 10 to Z as 35."""
    add = lambda r, c: F.when(c == "", r).when(c.between("0", "9"), (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(F.split(text, ""), F.lit(0), add)


def _email(value: Column, key: Column) -> Column:
    """Addresses that differ in capitals only stay alike; capitals stay in their places."""
    name = F.substring_index(value, "@", 1)
    new = _permute_text(F.translate(name, ascii_uppercase, ascii_lowercase), key)
    cased = F.zip_with(F.split(new, ""), F.split(name, ""), lambda n, old: F.when(old.between("A", "Z"), F.upper(n)).otherwise(n))
    return F.concat(F.array_join(cased, ""), F.lit("@"), F.substring_index(value, "@", -1))


def _iban(value: Column, key: Column) -> Column:
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, account = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))
    made = F.transform(F.array(_permute_text(account, key)), lambda a: F.concat(country, _padded(98 - _remainder_97(F.concat(a, country, F.lit("00"))), 2), a))
    valid = _remainder_97(F.concat(account, F.substring(plain, 1, 4))) == 1
    return F.when(valid, _fill(value, made[0]))


def _ip(value: Column, key: Column) -> Column:
    octet = lambda k: F.split(value, r"\.")[k].cast("long")
    join = lambda a, b: F.concat_ws(".", *(F.shiftright(x, n).bitwiseAND(F.lit(255)).cast("string") for x in (a, b) for n in (8, 0)))
    return _permute_number(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), (65536, 65536), key, join)


def _date(value: Column, key: Column) -> Column:
    """A date written alike: as many digits, and the day first only where it was.

    Leap and common years permute among themselves, as do the days of a year
    that can be written so. Every pair of a year and a day is then a date.
    """
    numbers = lambda found: F.split(F.lit(" ".join(map(str, found))), " ").cast("array<int>")
    part = lambda k: F.split(value, "[-./]")[k]
    # With slashes the month is read first where that gives a month.
    slashes, high = value.contains("/"), part(0).cast("int") > 12
    month_first = slashes & ~high
    year = F.when(value.contains("-"), part(0)).otherwise(part(2)).cast("int")
    month = F.when(month_first, part(0)).otherwise(part(1))
    day = F.when(value.contains("-"), part(2)).when(month_first, part(1)).otherwise(part(0))
    leap = F.coalesce(F.day(F.last_day(F.make_date(year, F.lit(2), F.lit(1)))) == 29, F.lit(False))
    years = F.when(leap, numbers(filter(isleap, YEARS))).otherwise(numbers(y for y in YEARS if not isleap(y)))
    every = numbers(100 * m + d for m in range(1, 13) for d in range(1, monthrange(2000, m)[1] + 1))
    alike = lambda x: (
        (leap | (x != 229)) & ((F.length(month) == 2) | (x < 1000)) & ((F.length(day) == 2) | (x % 100 < 10)) & (~(slashes & high) | (x % 100 > 12))
    )

    def made(s: Column) -> Column:
        left = F.array_position(s["years"], year) - 1
        right = F.array_position(s["days"], month.cast("int") * 100 + day.cast("int")) - 1

        def join(a: Column, b: Column) -> Column:
            y, at = s["years"][a.cast("int")].cast("string"), s["days"][b.cast("int")]
            m, d = F.lpad(F.floor(at / 100).cast("string"), F.length(month), "0"), F.lpad((at % 100).cast("string"), F.length(day), "0")
            gap = F.when(slashes, "/").otherwise(".")
            return F.when(value.contains("-"), F.concat_ws("-", y, m, d)).when(month_first, F.concat_ws("/", m, d, y)).otherwise(F.concat(d, gap, m, gap, y))

        return F.when((left >= 0) & (right >= 0), _permute_number(left, right, (F.size(s["years"]), F.size(s["days"])), key, join))

    return F.transform(F.array(F.struct(years.alias("years"), F.filter(every, alike).alias("days"))), made)[0]


def _ssn(value: Column, key: Column) -> Column:
    area = _part(value, 1, 3)
    left = (area - 1 - (area > 666).cast("long")) * 99 + _part(value, 5, 2) - 1

    def join(a: Column, b: Column) -> Column:
        number = F.floor(a / 99) + 1
        return F.concat_ws("-", _padded(number + (number > 665).cast("long"), 3), _padded(a % 99 + 1, 2), _padded(b + 1, 4))

    return _permute_number(left, _part(value, 8, 4) - 1, (898 * 99, 9999), key, join)


def _card(value: Column, key: Column) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")
    inner = _permute_text(F.substring(digits, F.lit(2), F.length(digits) - 2), key)
    start = F.transform(F.array(inner), lambda x: F.concat(F.substring(digits, 1, 1), x))
    whole = F.flatten(F.transform(start, lambda s: F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(s, d.cast("string")))))
    valid = lambda number: F.call_function("luhn_check", number)
    return F.when(valid(digits), _fill(value, F.filter(whole, valid)[0]))


def _us_phone(value: Column, key: Column) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    last = F.substring(digits, -10, 10)
    join = lambda a, b: F.concat(_padded(F.floor(a / 800) + 200, 3), _padded(a % 800 + 200, 3), _padded(b, 4))
    new = _permute_number((_part(last, 1, 3) - 200) * 800 + _part(last, 4, 3) - 200, _part(last, 7, 4), (640_000, 10_000), key, join)
    return _fill(value, F.concat(F.when(F.length(digits) > 10, F.lit("1")).otherwise(""), new))


def _phone(value: Column, key: Column) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    new = F.concat(F.substring(digits, 1, 3), _permute_text(F.substring(digits, F.lit(4), F.length(digits)), key))
    return F.when(F.length(digits).between(8, 15), _fill(value, new))


_MAKERS = {"email": _email, "iban": _iban, "ip": _ip, "date": _date, "ssn": _ssn, "card": _card, "us_phone": _us_phone, "phone": _phone}


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value, or the value itself where it isn't valid."""
    chosen = F
    for kind, pattern in PATTERNS.items():
        chosen = chosen.when(value.rlike(f"^(?:{pattern})$"), _MAKERS[kind](value, F.concat(key, F.lit(f"|{kind}"))))
    return F.coalesce(chosen, value)


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data of every whole text replaced by pseudonyms.

    Covers e-mail addresses (the domain stays), IBANs, IPv4 addresses, dates
    in digits from 1800 to 2199, US social security numbers, card numbers and
    phone numbers with a country code or in US form. Numbers that fail their
    check stay as they are. The same ``key`` gives the same pseudonyms in every
    run. Other columns, null and empty texts are unchanged.
    """
    # Read from a table of one row, the key stands in no plan and no event log.
    secret = free_name(docs, "secret")
    columns, docs = docs.columns, docs.crossJoin(F.broadcast(docs.sparkSession.createDataFrame([(key,)], f"`{secret}` string")))
    text, pattern = F.col(f"`{text_col}`"), F.lit(_anywhere())
    new = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda v: pseudonym(v, F.col(secret)))
    between = F.split(text, _anywhere(), -1)
    joined = F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.when(F.regexp_like(text, pattern), joined).otherwise(text)
    return docs.select(*(changed.alias(c) if c == text_col else F.col(f"`{c}`") for c in columns))
