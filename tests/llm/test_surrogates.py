"""Surrogates: format, distinctness and coreference. All personal data here is made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from paddock.llm import surrogates

TEXTS = [None, "", "Mr. John Smith met Anna Smith. John Smith called +1 (017) 555-7713 or (017) 555-7713.",
         "pay 4111 1111 1111 1111 or 4111111111111111, not 4111111111111112; id 12345678", "from 10.0.0.1 not 300.1.1.1, v4.0.1",
         "und.34@mail7.example.com, UND.34@mail7.example.com", "Анна Иванова пишет", "The The Der Der stays", "x" * 100_000,
         "+1### | (017)$$$ | 555-7713!!"]


def test_texts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("kind", F.lit("z"))
    rows = {r.doc_id: r for r in surrogates.with_surrogates(docs, b"test key").collect()}
    assert [rows[i].text for i in (0, 1, 7, 8)] == [TEXTS[i] for i in (0, 1, 7, 8)] and rows[0].kind == "z"
    for i, r in rows.items():
        for kind, a, b in (e.split(":") for e in r.entities.split(",") if e):
            assert len(r.text[int(a):int(b)]) > 3, kind
    first, second = re.match(r"Mr\. (\w+ \w+) met (\w+ \w+)\. ", rows[2].text).groups()
    assert f" {first} called +1 (" in rows[2].text and "Smith" not in rows[2].text
    assert first.split()[0] in surrogates.GIVEN_NAMES["male latin"].split() and second.split()[0] in surrogates.GIVEN_NAMES["female latin"].split()
    assert first.split()[1] == second.split()[1]
    long, short = re.search(r"\+1 (\(\d{3}\) \d{3}-\d{4}) or (\(\d{3}\) \d{3}-\d{4})\.", rows[2].text).groups()
    assert long == short != "(017) 555-7713"
    spaced, plain = re.match(r"pay ([\d ]{19}) or (\d{16}), not 4111111111111112; id 12345678$", rows[3].text).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111" and surrogates._checksum(plain) % 10 == 0
    assert re.fullmatch(r"from (\d+\.){3}\d+ not 300\.1\.1\.1, v4\.0\.1", rows[4].text) and "10.0.0.1" not in rows[4].text
    a, b = rows[5].text.split(", ")
    assert a.lower() == b.lower() and "mail7" not in a and a.endswith(".com")
    assert rows[6].text.split()[0] in surrogates.GIVEN_NAMES["female cyrillic"].split()
    assert re.fullmatch(r"\+1### \| \(\d{3}\)\$\$\$ \| \d{3}-\d{4}!!", rows[9].text) and re.sub(r"\D", "", rows[9].text) == re.sub(
        r"\D", "", "1" + short)
    assert surrogates.with_surrogates(docs.limit(0), b"k").collect() == []


def test_replacements_are_one_to_one_and_never_the_same():
    made = surrogates.Surrogates(b"k")
    for size in (2, 5, 100, 1000):
        values = [made.other(x, size, "t") for x in range(size)]
        assert sorted(values) == list(range(size)) and all(x != y for x, y in enumerate(values))
    words = [a + b + c for a in "BCD" for b in "aeiou" for c in "bcdfg"] + surrogates.GIVEN_NAMES["male latin"].split()
    assert len({made.word(w) for w in words}) == len(words)


def test_numbers_next_to_other_digits():
    card, phone, account = "4111 1111 1111 1111", "640-555-0953", "DE89 3704 0044 0532 0130 00"
    for text, data in [(f"{card} 12/27", [card]), (f"{card} 123", [card]), (f"12 {card}", [card]), (f"5234 {card} 1", [card]),
                       ("4111111111111111 12/27 123", ["4111111111111111"]), ("3782 822463 10005 12/27", ["3782 822463 10005"]),
                       (f"{phone} 12", [phone]), (f"{card} {phone} 7", [card, phone]), (f"10.0.0.1 {card} 99", ["10.0.0.1", card]),
                       (f"+1 {phone} 12", [f"+1 {phone}"]), ("+44 20 7946 0958 1234 5", ["+44 20 7946 0958"]), ("078-05-1120 12", ["078-05-1120"]),
                       (f"{account} BIC", [account]), ("1990 1991 1992 1993 1994 1995", []), ("4111111111111112 3", [])]:
        found = [text[a:b] for a, b, _ in surrogates.find_entities(text)]
        assert len(found) == len(data) and all(f.startswith(d) for f, d in zip(found, data)), text


def test_names_of_any_script_and_in_capitals():
    made = surrogates.Surrogates(b"k")
    for text, data in [("Mr. Öğüş left", ["Mr. Öğüş"]), ("JOHN SMITH REPORTED IT. Smith left", ["JOHN SMITH", "Smith"]), ("Siobhan Murphy", ["Siobhan Murphy"]),
                       ("Priya Sharma", ["Priya Sharma"]), ("王伟 ok", ["王伟"]), ("MR. SMITH met", ["MR. SMITH"]), ("Dr. Σίσυφος", ["Dr. Σίσυφος"]),
                       ("Herr Đặng, Frau Ńż, Mr. Աբո", ["Herr Đặng", "Frau Ńż", "Mr. Աբո"]), ("call 6405550953 at 1700000000", ["6405550953"]),
                       ("2001:db8::ff00:42:8329 at 12:30:45, std::abc", ["2001:db8::ff00:42:8329"]), ("12 Baker Street", ["12 Baker Street"]),
                       ("THE ANNUAL REPORT OF NASA", [])]:
        found = [(text[a:b], kind) for a, b, kind in surrogates.find_entities(text)]
        assert [x for x, _ in found] == data, text
        for x, kind in found:
            new = made.replace(kind, x)
            assert not {w for w in re.findall(r"\w{2,}", x) if not surrogates._is_title(w)} & set(re.findall(r"\w+", new)) - {"Street"}, (x, new)
    assert made.replace("name", "JOHN SMITH") == made.replace("name", "John Smith").upper()
    assert made.replace("ip6", "2001:0db8:0000:0000:0000:ff00:0042:8329") == made.replace("ip6", "2001:db8::ff00:42:8329")


def test_a_key_is_demanded_and_nothing_unchanged_is_listed(spark):
    docs = spark.createDataFrame([(1, "-@-.com", "old")], "doc_id long, text string, entities string")
    with pytest.raises(ValueError):
        surrogates.with_surrogates(docs, b"")
    assert [tuple(r) for r in surrogates.with_surrogates(docs, b"k").collect()] == [(1, "-@-.com", "")]


def test_names_anywhere_in_a_run_and_alone():
    for text, names in [("Mr. Smith left. Dr. Jones said", ["Mr. Smith", "Dr. Jones"]), ("Contact John Smith now", ["John Smith"]),
                        ("Yesterday Anna Brown and Brown, Anna", ["Anna Brown", "Brown", "Anna"]), ("Smith's, says Mr Smith", ["Smith", "Mr Smith"]),
                        ("Prof. Dr. Weber, Herr von Braun", ["Prof. Dr. Weber", "Herr von Braun"]), ("Mr. J. McDonald", ["Mr. J. McDonald"]),
                        ("John F. Kennedy And Mary O'Brien", ["John F. Kennedy", "Mary O'Brien"]), ("Ask Jean-Pierre Roux", ["Jean-Pierre Roux"]),
                        ("Mark the day. The Dr. is in", []), ("Mark Smith. Mark left", ["Mark Smith", "Mark"])]:
        assert [text[a:b] for a, b, _ in surrogates.find_entities(text)] == names, text
    made = surrogates.Surrogates(b"k")
    assert made.replace("name", "Mr. John Smith").split()[1:] == [made.replace("name", "John"), made.replace("name", "Smith")]
    assert made.replace("name", "Herr von Braun").startswith("Herr von ") and "Braun" not in made.replace("name", "Herr von Braun")
