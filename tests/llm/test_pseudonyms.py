"""Pseudonyms keep the format, validity and equality of personal data.

All personal data here are made up for the tests.
"""

from __future__ import annotations

import re
from datetime import date

from ledgerflow.llm.pseudonyms import pseudonymize


def _luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


def _iban(value: str) -> bool:
    plain = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


VALID = {
    "card": (["4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "3782 822463 10005", "6011000990139424"], _luhn),
    "iban": (["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"], _iban),
    "ssn": (["123-45-6789", "665-01-0001", "899-99-9999"], lambda v: re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", v)),
    "phone": (["+1 (743) 555-3824", "743-555-3824", "+49 30 1234567", "+1 (017) 555-7713"], lambda v: v),
    "mail": (["bob.smith7@mail.example.com", "a@b.org"], lambda v: v),
    "iso date": (["1984-02-29", "2096-12-31", "1901-01-01"], date.fromisoformat),
    "dotted date": (["31.12.1999"], lambda v: date(int(v[6:]), int(v[3:5]), int(v[:2]))),
    "slashed date": (["12/31/1999"], lambda v: date(int(v[6:]), int(v[:2]), int(v[3:5]))),
}


def _pseudonyms(spark, texts: list[str | None], key: str = "k") -> list[str | None]:
    docs = spark.createDataFrame([(k, t, t) for k, t in enumerate(texts)], "doc_id long, text string, `left.key` string")
    found = pseudonymize(docs, key)
    assert found.columns == docs.columns
    rows = found.collect()
    assert [r["left.key"] for r in rows] == texts
    return [r["text"] for r in rows]


def test_valid_values_become_other_valid_values_of_the_same_format(spark):
    values = [(v, check) for some, check in VALID.values() for v in some]
    new = _pseudonyms(spark, [f"<{v}>, and again {v}. {v}" for v, _ in values])
    for (value, check), text in zip(values, new):
        made = text[1 : len(value) + 1]
        assert text == f"<{made}>, and again {made}. {made}"
        assert _shape(made) == _shape(value) and check(made), (value, made)
        assert made != value or len(value) < 8
    ip = _pseudonyms(spark, ["from 152.143.123.131 on"])[0].split()[1]
    assert ip != "152.143.123.131" and all(int(x) < 256 for x in ip.split("."))


def test_values_end_where_a_following_word_or_number_starts(spark):
    ibans = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "PL61109010140000071219812874", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
    phones = ["+44 20 7946 0958", "+49 30 1234567", "+33 1 23 45 67 89", "+44 (0)20 7946 0958", "+49 (30) 123-456 78"]
    alone = dict(zip(ibans + phones, _pseudonyms(spark, ibans + phones)))
    assert all(new != old and _shape(new) == _shape(old) for old, new in alone.items()) and all(_iban(alone[v]) for v in ibans)
    cases = [(v, after) for v in ibans for after in ("BIC", "EUR", "12", "7", "2024")] + [(v, "12345678901") for v in phones]
    cases += [("+44 20 7946 0958", "42"), ("+33 1 23 45 67 89", "7 items")]
    assert _pseudonyms(spark, [f"{v} {after}" for v, after in cases]) == [f"{alone[v]} {after}" for v, after in cases]
    values = ["2024-10-01", "01.10.2024", "743-555-3824", "4111 1111 1111 1111", "10.20.30.40", "123-45-6789"]
    pairs = [(a, b) for a in phones for b in values]
    after = dict(zip(values, _pseudonyms(spark, values)))
    assert _pseudonyms(spark, [f"{a} {b}" for a, b in pairs]) == [f"{alone[a]} {after[b]}" for a, b in pairs]


def test_equal_cards_are_linked_whatever_their_spacing_and_the_key_counts(spark):
    spaced, plain = _pseudonyms(spark, ["4111 1111 1111 1111", "4111111111111111"])
    assert spaced.replace(" ", "") == plain
    assert _pseudonyms(spark, ["4111111111111111"], "other") != [plain]


def test_addresses_are_linked_whatever_their_capitals(spark):
    some, plain, other = _pseudonyms(spark, ["Bob.SMITH@x.com", "bob.smith@x.com", "bob.smyth@x.com"])
    assert some.lower() == plain != "bob.smith@x.com" and _shape(some) == "Aaa.AAAAA@a.aaa" and other != plain


def test_the_key_stands_in_no_plan(spark, capsys):
    docs = spark.createDataFrame([(1, "4111111111111111", "s", "t")], "doc_id long, text string, secret string, `a.b` string")
    found = pseudonymize(docs, "made-up-key-for-this-test")
    assert found.columns == docs.columns
    found.explain("extended")
    shown = capsys.readouterr().out
    assert "sha2" in shown and "made-up-key" not in shown


def test_pseudonyms_are_a_permutation(spark):
    days = [date.fromordinal(date(1950, 1, 1).toordinal() + k).isoformat() for k in range(2000)]
    octets = [f"10.0.{a}.{b}" for a in range(8) for b in range(250)]
    for values in (days, octets):
        assert len(set(_pseudonyms(spark, values))) == len(values)


def test_dates_of_any_usual_writing_permute_among_dates_written_alike(spark):
    some = [date.fromordinal(date(1984, 1, 1).toordinal() + k) for k in range(731)]
    some += [date(1800, 1, 1), date(1899, 12, 31), date(1900, 2, 28), date(2100, 3, 1), date(2199, 12, 31)]
    forms = {
        "3/14/1985": (lambda d: f"{d.month}/{d.day}/{d.year}", r"(?P<m>\d+)/(?P<d>\d+)/(?P<y>\d+)"),
        "1.2.1990": (lambda d: f"{d.day}.{d.month}.{d.year}", r"(?P<d>\d+)\.(?P<m>\d+)\.(?P<y>\d+)"),
        "1990-2-1": (lambda d: f"{d.year}-{d.month}-{d.day}", r"(?P<y>\d+)-(?P<m>\d+)-(?P<d>\d+)"),
        "03/14/1985": (lambda d: f"{d:%m/%d/%Y}", r"(?P<m>\d+)/(?P<d>\d+)/(?P<y>\d+)"),
        "14/3/1985": (lambda d: f"{d.day}/{d.month}/{d.year}" if d.day > 12 else None, r"(?P<d>\d+)/(?P<m>\d+)/(?P<y>\d+)"),
    }
    old = {write(d): pattern for write, pattern in forms.values() for d in some if write(d)}
    new = _pseudonyms(spark, list(old))
    assert len(set(new)) == len(old) and sum(a == b for a, b in zip(old, new)) < 5
    for (text, pattern), made in zip(old.items(), new):
        assert _shape(made) == _shape(text)
        parts = re.fullmatch(pattern, made)
        assert date(*(int(parts[k]) for k in "ymd")), (text, made)
    odd = ["2/30/1985", "31.4.1990", "1900-2-29", "0/1/1990", "13/13/1990", "1799-12-31", "1.2.3", "0000-01-01"]
    assert _pseudonyms(spark, odd) == odd


def test_an_empty_table_stays_empty(spark):
    assert pseudonymize(spark.createDataFrame([], "doc_id long, text string"), "k").collect() == []


def test_other_text_stays(spark):
    texts = [
        None, "", " ", "4111 1111 1111 1112", "1985-02-29", "1.2.3.4.5", "id_4111111111111111", "0.4111111111111111", "000-12-3456",
        "DE88 3704 0044 0532 0130 00", "$1 \\2 plain é 日本", "a@b", "12/2024 and 3.5%",
    ]
    assert _pseudonyms(spark, texts) == texts


def test_a_very_long_text_is_read_whole(spark):
    text = "word " * 200_000
    (new,) = _pseudonyms(spark, [f"4111111111111111 {text}4111111111111111"])
    assert new == f"{new[:16]} {text}{new[:16]}" and new[:16] != "4111111111111111"
