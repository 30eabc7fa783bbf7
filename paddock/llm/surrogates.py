"""Personal data replaced by made-up values of the same type and format.

Every replacement is a keyed permutation: within its format (the digits of a phone number, the letters of a name by
case and vowel) each value maps to exactly one other. So different entities never share a surrogate, one entity has
the same surrogate in all documents, and none keeps its own value, without any table of entities or shuffle. Given names
map to names of the same gender and script. Candidates that fail a check of their type (card checksum, address range,
given name taken for an unlisted one) are walked on along the permutation, which keeps the mapping one to one.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Given names by gender and script; a name is replaced by another of its own row.
GIVEN_NAMES = {
    "female latin": "Alice Amelia Anna Barbara Carmen Caroline Catherine Charlotte Claire Clara Diana Elena Elizabeth Emily Emma Eva Hannah "
                    "Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie Martha Mary Michelle "
                    "Monica Nancy Nicole Olivia Patricia Petra Rachel Rebecca Sandra Sarah Sofia Sophie Susan Teresa Ursula "
                    "Aisha Ananya Anjali Ayşe Deepika Elif Fatima Kavita Lakshmi Leila Mei Niamh Priya Saoirse Siobhan Sunita Yasmin Zeynep",
    "male latin": "Alexander Andrew Anthony Antonio Benjamin Bernard Brian Carlos Charles Christopher Daniel David Edward Felix Francisco "
                  "Frank George Hans Henry Jack Jacob James Jean Johann John Jonathan Jose Joseph Juan Jürgen Karl Kevin Lucas Luis Mark Martin "
                  "Matthew Michael Miguel Nicolas Oliver Patrick Paul Pedro Peter Philip Pierre Richard Robert Stefan Steven Thomas William "
                  "Ahmed Amit Arjun Ciarán Emre Hassan Ibrahim Kenji Mehmet Mohammed Mustafa Omar Rahul Rajesh Ravi Sanjay Seán Vijay",
    "female cyrillic": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    "male cyrillic": "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей Юрий",
    "female greek": "Άννα Ελένη Κατερίνα Μαρία Σοφία", "male greek": "Γιώργος Δημήτρης Κώστας Νίκος Παύλος",
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora"
#: Words that end a name where titles and headings capitalise them.
NO_NAMES = frozenset("The And Or Of In On At For From With To Is Was Has Der Die Das Und Oder Mit Ist Le Les Et Ou Est El Los Y O Es".split())
#: Given names that are ordinary words, too: alone they count only where the text has them in a full name.
ORDINARY = frozenset("Mark Frank Jack Pierre Claire Linda".split())
#: Letters that stand for each other, in lower case; other characters stay as part of the format.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]

#: Family names that begin Chinese names; with one or two characters after them they count where no others stand beside them.
FAMILY_NAMES = "王李张刘陈杨黄赵吴周徐孙朱胡郭林郑梁谢宋"
STREETS = "Street St Avenue Ave Road Rd Lane Ln Drive Boulevard Blvd Court Square"
#: Ranges whose characters stand for each other: ideographs and Hangul syllables.
SYLLABLES = [(0x4E00, 0x9FFF), (0xAC00, 0xD7A3)]

_NAME_ROW = {name: (row.split(), i) for row in GIVEN_NAMES.values() for i, name in enumerate(row.split())}
_TITLES, _STREETS = frozenset(TITLES.split()), frozenset(STREETS.split())
_LETTER = {c: (row, i) for row in LETTERS for i, c in enumerate(row)}
_EMAIL = re.compile(r"(?<![\w.%+-])[\w%+-][\w.%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
_NUMBER = re.compile(r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)?\d(?:[ .-]?\d){5,18}(?![\w]|\.\d)")
#: A phone number with country and area code, also where a table or stray marks separate its parts.
_FULL_PHONE = re.compile(r"\+\d{1,3}\W{1,8}\(\d{2,4}\)\W{1,8}\d{3}-\d{4}(?!\w)")
_ADDRESS = re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)")
_IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_PHONE = re.compile(r"\+\d[\d ().-]+|\(\d{2,4}\)[ .-]?\d{3}[ .-]?\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4}")
#: Usual forms of card, social security and phone numbers; they count wherever they end at a separator, whatever digits surround them.
_FORMS = re.compile(r"(?<![\w.])(?:\d{13,19}|(?:[3-6]\d|2[2-7])\d\d([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})|\d{3}-\d{2}-\d{4}"
                    r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?\d{3}[ .-]?|\d{3}[ .-]\d{3}[ .-])\d{4})(?!\w|\.\d)")
#: Other phone numbers with a country or area code.
_DIALLED = re.compile(r"(?<![\w.])(?=[+(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)?\d(?:[ .-]?\d){5,18}(?!\w|\.\d)")
_SOCIAL = re.compile(r"\d{3}-\d{2}-\d{4}")
_LAST_PART = re.compile(r"[ .-][^ .-]*$")
#: A capitalised word (McDonald, O'Brien, Jean-Pierre), and a run of them with titles, initials and particles such as "von der".
_SHOUTED = r"\p{Lu}{2,}+(?:[-'’]\p{Lu}++)*+(?!\p{L})"
_CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:[-'’]?\p{Lu}\p{Ll}++)*+(?!\p{L})"
_PARTICLES = r"(?:(?:von|van|de|del|da|di|du|dos)(?: (?:der|den|la|las|los))? )?"
_WORD = regex.compile(rf"\b(?:{_CAPITALISED}|{_SHOUTED})")
_PART = rf"(?:(?i:{TITLES.replace(' ', '|')})\.(?= )|\p{{Lu}}\.(?= )|{_CAPITALISED}|{_SHOUTED})"
_IDEOGRAPHS = regex.compile(rf"(?<!\p{{Han}})[{FAMILY_NAMES}]\p{{Han}}{{1,2}}+(?!\p{{Han}})")
_STREET = regex.compile(rf"(?<!\w)\d{{1,5}} (?:{_CAPITALISED} ){{1,3}}(?:{STREETS.replace(' ', '|')})\b")
_ADDRESS_6 = re.compile(r"(?<![\w:.])[0-9A-Fa-f]{1,4}:[0-9A-Fa-f:]{3,34}(?![\w:])")
#: Ten digits in a row as an area code, an exchange and a line; neither of the first two begins with 0 or 1.
_TEN_DIGITS = re.compile(r"(?<![\w.+-])[2-9]\d\d[2-9]\d{6}(?![\w-]|\.\d)")
_NAMES = regex.compile(rf"\b{_PART}(?: {_PARTICLES}{_PART})*+")


@lru_cache(10_000)
def _alphabet(c: str) -> tuple[str, int] | None:
    """The characters that may stand for ``c``, in lower case, and its place among them; None for one that stays.

    Letters that ``LETTERS`` does not list, accented ones included, stand for those of the same kind near them in Unicode.
    """
    if c in "0123456789":
        return "0123456789", int(c)
    low = c.lower() if len(c.lower()) == 1 else c
    if low in _LETTER or not c.isalpha():
        return _LETTER.get(low)
    at, kind = ord(low), lambda x: (x.isalpha(), x.lower() == x, len(x.upper()), x.upper() == x)
    first, last = next(((a, b) for a, b in SYLLABLES if a <= at <= b), (at & ~127, at | 127))
    row = "".join(x for x in map(chr, range(first, last + 1)) if kind(x) == kind(low) and x not in _LETTER)
    return row, row.index(low)


class Surrogates:
    """Keyed replacements; equal keys give equal replacements everywhere."""

    def __init__(self, key: bytes) -> None:
        self.key = hashlib.blake2b(key, digest_size=32).digest()
        self.word = lru_cache(100_000)(self._word)

    def _feistel(self, x: int, half: int, tweak: str, back: bool) -> int:
        a, b = x >> half, x & ((1 << half) - 1)
        for i in reversed(range(6)) if back else range(6):
            kept = a if back else b
            f = hashlib.blake2b(f"{tweak}|{i}|{kept}".encode(), key=self.key, digest_size=32).digest()
            f = int.from_bytes(f, "big") & ((1 << half) - 1)
            a, b = (b ^ f, a) if back else (b, a ^ f)
        return a << half | b

    def _permuted(self, x: int, size: int, tweak: str, back: bool = False) -> int:
        half = max(1, -(-(size - 1).bit_length() // 2))
        while True:  # values outside the range are walked on
            x = self._feistel(x, half, tweak, back)
            if x < size:
                return x

    def other(self, x: int, size: int, tweak: str) -> int:
        """A permutation of ``range(size)`` that leaves no value in place (for more than one value)."""
        return self._permuted((self._permuted(x, size, tweak) + 1) % size, size, tweak, back=True)

    def digits(self, text: str, tweak: str) -> str:
        """Other digits, as many as before."""
        return str(self.other(int(text), 10 ** len(text), f"{tweak}{len(text)}")).zfill(len(text)) if text else text

    def letters(self, text: str, tweak: str) -> str:
        """Other letters and digits of the same kinds in the same places; upper case stays upper case."""
        places = [_alphabet(c) for c in text]
        value, size, form = 0, 1, []
        for place in filter(None, places):
            value, size = value * len(place[0]) + place[1], size * len(place[0])
            form.append(place[0][0])
        if size == 1:
            return text
        value, out = self.other(value, size, f"{tweak}{''.join(form)}"), list(text)
        for i in reversed(range(len(text))):
            if places[i]:
                value, at = divmod(value, len(places[i][0]))
                out[i] = places[i][0][at].upper() if text[i].isupper() else places[i][0][at]
        return "".join(out)

    def _word(self, word: str) -> str:
        """A name's surrogate: a given name of the same row, or letters that spell no listed name. Capitals stay capitals."""
        if len(word) > 1 and word.isupper():
            return self.word(word.capitalize()).upper()
        if word in _NAME_ROW:
            row, at = _NAME_ROW[word]
            return row[self.other(at, len(row), row[0])]
        new = self.letters(word, "name")
        while new in _NAME_ROW:
            new = self.letters(new, "name")
        return new

    def replace(self, kind: str, text: str) -> str:
        if kind == "email":
            local, _, domain = text.partition("@")
            host, _, top = domain.rpartition(".")
            return f"{self.letters(local, 'local')}@{self.letters(host, 'host')}.{top}"
        if kind == "ip":
            number = int.from_bytes(bytes(map(int, text.split("."))), "big")
            return ".".join(map(str, self.other(number, 2**32, "ip").to_bytes(4, "big")))
        if kind == "ip6":
            new = ipaddress.IPv6Address(self.other(int(ipaddress.IPv6Address(text)), 2**128, "ip6"))
            written = new.exploded if len(text) == 39 else new.compressed
            return written.upper() if text.isupper() else written
        if kind == "street":
            return re.sub(r"\w+", lambda m: m[0] if m[0] in _STREETS else self.letters(m[0], "street"), text)
        if kind == "iban":
            return text[:2] + self.letters(text[2:], text[:2])
        if kind == "name":
            return re.sub("[^ -]+", lambda m: m[0] if _is_title(m[0]) or m[0].islower() else self.word(m[0]), text)
        plain = re.sub(r"\D", "", text)
        if kind == "card":
            new = self.digits(plain[:-1], "card")
            new += str(-_checksum(new + "0") % 10)
        else:  # the country code stays, and a number is the same with or without it
            new = plain[:-10] + self.digits(plain[-10:], kind)
        left = iter(new)
        return re.sub(r"\d", lambda _: next(left), text)


def _checksum(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))


def _blanked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with a character that no pattern takes for data in the place of each of the ordered ``spans``."""
    out, at = [], 0
    for a, b, _ in spans:
        out += [text[at:a], "_" * (b - a)]
        at = b
    return "".join([*out, text[at:]]) if spans else text


def _is_title(word: str) -> bool:
    return word.rstrip(".") in _TITLES or word.isupper() and word.rstrip(".").capitalize() in _TITLES


def _full_names(text: str) -> list[tuple[int, int, str]]:
    """Names that begin with a title or a listed given name, at any word of a run of capitalised ones.

    A name is written in one way: words all in capitals end one that is not, and a name in capitals has one given and one family
    name, since whole sentences can be in capitals.
    """
    found = []
    for run in _NAMES.finditer(text):
        start = end = capitals = None  # of the name that the words belong to
        at, words = run.start(), 0
        for word in [*run[0].split(" "), "The"]:  # the last one ends what is open
            title, shouted = _is_title(word), len(word) > 2 and word.isupper()
            plain = word.capitalize() if shouted else word
            if plain in NO_NAMES or end and (title or shouted != capitals and not word.endswith(".") or capitals and words > 1):
                if end and (text[start:end] not in ORDINARY):
                    found.append((start, end, "name"))
                start = end = None
            if start is None and plain not in NO_NAMES and (title or plain.split("-")[0] in _NAME_ROW):
                start, words = at, 0
            if start is not None and not title and not word.islower():
                end, capitals, words = at + len(word), shouted, words + 1
            at += len(word) + 1
    return found


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of personal data in order; where two overlap, the earlier kind of this list wins.

    Long numbers count only with a valid card checksum, internet addresses only if they are valid. Names begin with a title, a
    listed given name or, in ideographs, a listed family name; where a text has such a name, its words count alone, too, and
    also in capitals. Names that nothing marks as such, and dates of birth, are not found.
    """
    found: list[tuple[int, int, str]] = []
    free = text  # with what is found blanked out

    def add(pattern: re.Pattern, kind: Callable[[str], str | None], parts: bool = False) -> None:
        """Matches that are of a kind; with ``parts``, also the longest beginning up to a separator, from any place on."""
        nonlocal free
        new, at = [], 0
        while m := pattern.search(free, at):
            s = m[0]
            while not (name := kind(s)) and parts and (cut := _LAST_PART.search(s)):
                s = s[:cut.start()]
            at = m.start() + len(s) if name else m.start() + 1 if parts else m.end()
            if name:
                new.append((m.start(), at, name))
        free = _blanked(free, new)
        found.extend(new)

    def number(s: str) -> str | None:
        plain = re.sub(r"\D", "", s)
        if 13 <= len(plain) <= 19 and "+" not in s and "(" not in s:
            return "card" if _checksum(plain) % 10 == 0 and plain.strip("0") else None
        return "social" if _SOCIAL.fullmatch(s) else "phone" if _PHONE.fullmatch(s) and 9 <= len(plain) <= 15 else None

    def account(s: str) -> str | None:
        plain = s.replace(" ", "")
        return "iban" if len(plain) > 11 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 else None

    def address(s: str) -> str | None:
        try:
            return "ip6" if ipaddress.IPv6Address(s) and len([p for p in s.split(":") if p]) > 2 else None
        except ValueError:
            return None

    if "@" in text:
        add(_EMAIL, lambda s: "email")
    add(_ADDRESS, lambda s: "ip" if all(int(p) < 256 for p in s.split(".")) else None)
    if "::" in text or text.count(":") > 6:
        add(_ADDRESS_6, address)
    add(_IBAN, account, parts=True)
    add(_FULL_PHONE, lambda s: "phone")
    add(_FORMS, number, parts=True)
    add(_DIALLED, number, parts=True)
    add(_NUMBER, number)
    add(_TEN_DIGITS, lambda s: "phone")
    add(_STREET, lambda s: "street")
    if not free.isascii():
        add(_IDEOGRAPHS, lambda s: "name")
    names = _full_names(free)
    free = _blanked(free, names)
    if known := {w.upper() for a, b, _ in names for w in _WORD.findall(text, a, b) if not _is_title(w)}:
        # A word in capitals may be an abbreviation; of two letters it stays.
        names += [(*m.span(), "name") for m in _WORD.finditer(free) if m[0].upper() in known and (len(m[0]) > 2 or not m[0].isupper())]
    found += names
    return sorted(found)


def with_surrogates(docs: DataFrame, key: bytes, text: str = "text", entities: str = "entities") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``entities``: kind and place of each in the new text.

    Entities read ``kind:start:end``, comma-joined, in code points with exclusive ends. NULL texts stay NULL and have none. Whoever
    has ``key`` can undo the replacements, so it must be given and kept apart from the texts. A column that already has the
    name in ``entities`` is replaced.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    kept = [c for c in docs.columns if c != entities]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(entities, T.StringType())])

    def rewritten(made: Surrogates, old: str) -> tuple[str, str]:
        out, spans, at, length = [], [], 0, 0
        for a, b, kind in find_entities(old):
            new = made.replace(kind, old[a:b])
            if new == old[a:b]:  # nothing in it stands for anything else, as in "-@-.com"
                continue
            length += a - at
            spans.append(f"{kind}:{length}:{length + len(new)}")
            out += [old[at:a], new]
            length, at = length + len(new), b
        return "".join([*out, old[at:]]), ",".join(spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = Surrogates(key)
        for batch in batches:
            pairs = [(None, "") if t is None else rewritten(made, t) for t in batch.column(text).to_pylist()]
            columns = {c: batch.column(c) for c in kept} | {text: pa.array([p[0] for p in pairs], pa.string()),
                                                            entities: pa.array([p[1] for p in pairs], pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, schema)
