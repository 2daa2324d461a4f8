"""Replaces personal data by keyed surrogates of the same type and format.

Each kind of entity is a number in mixed radix: a digit stays a digit, a vowel a
vowel, a consonant a consonant. A keyed Feistel permutation of those numbers
picks the surrogate, so one value always gets the same surrogate (coreference)
and two values never share one, without a table of values. Every surrogate is
turned back as a check before it is used.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from math import prod

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import with_results

# What stands before a secret: a key's name, with any prefix, and a separator.
SECRET_LABEL = (
    r"(?=[TtSsPpAaCcEe])(?i:token|secret|passw(?:or)?d|passphrase|pwd|credentials?|(?:api|access|secret|private|auth|account|encryption)[_ -]?key)"
    r"[\"']?\]?[ \t]*(?::=|=>|[:=])[ \t]*"
)
DETECTORS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    # Between quotes anything is a secret; without them it needs a digit, as prose and code follow such names too.
    "secret": SECRET_LABEL + r"""(?:"(?:[^"\\\n]|\\.)+"|'(?:[^'\\\n]|\\.)+'|(?=[^\s\d"'<>(),;]*\d)[^\s"'<>(),;]{6,})""",
    "phone": r"(?<![\w+])\+\d{1,3} ?\(?\d{2,4}\)?[ -]?\d{3,4}[ -]?\d{3,4}(?!\d)",
    "domestic": r"(?<![\w(+.-])(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}(?![\w-]|\.\d)",
    "social": r"(?<![\w.-])(?!000|666|9)\d{3}-\d{2}-\d{4}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: [A-Z0-9]{4}){3,7}(?: [A-Z0-9]{1,3})?(?!\w)|(?<!\w)[A-Z]{2}\d{2}[A-Z0-9]{11,30}(?!\w)",
    "card": r"(?<![\w.])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\w)",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|\.\d)",
    "ipv6": r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "name": r"\b(?:Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora)\.? [A-ZÀ-ÞА-Я][^\W\d_]+(?: [A-ZÀ-ÞА-Я][^\W\d_]+)?",
}
# First names by gender; a first name is replaced within its own list.
FIRST_NAMES = {
    "female": "Alice Anna Carla Clara Elena Emma Eva Hannah Ines Julia Laura Lucia Maria Marie Nina Olivia Paula Sara Sofia Teresa".split(),
    "male": "Adam Alan Carlos David Erik Felix Hugo Ivan Jan John Karl Leo Luis Marco Martin Paul Peter Robert Simon Thomas".split(),
}
# Characters that replace each other.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèêâôûäöü", "çñß", "ÁÉÍÓÚÀÈÊÂÔÛÄÖÜ", "ÇÑ"]
HEX = ["0123456789abcdef", "ABCDEF"]
HEX_KEY = re.compile(r"[\"']?[0-9a-fA-F]{16,}[\"']?")
LABEL = re.compile(SECRET_LABEL)
LETTERS = [*ALPHABETS, "абвгдежзиклмнопрстуфхцчшщэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ"]
ROUNDS = 6


def permute(digits: list[int], radices: list[int], key: bytes, back: bool = False) -> list[int]:
    """Keyed permutation of the numbers with these radices; ``back`` undoes it."""
    half = (len(digits) + 1) // 2
    sides, sizes = [], [prod(radices[:half]), prod(radices[half:])]
    for part, own in ((digits[:half], radices[:half]), (digits[half:], radices[half:])):
        value = 0
        for d, r in zip(part, own):
            value = value * r + d
        sides.append(value)
    for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
        to = turn % 2
        seed = f"{turn}|{sizes[0]}|{sizes[1]}|{sides[1 - to]}".encode()
        shift = int.from_bytes(hashlib.shake_256(key + seed).digest(16 + sizes[to].bit_length() // 8))
        sides[to] = (sides[to] + (-shift if back else shift)) % sizes[to]
    out = []
    for value, own in zip(sides, (radices[:half], radices[half:])):
        part = []
        for r in reversed(own):
            value, d = divmod(value, r)
            part.append(d)
        out += reversed(part)
    return out


def replace_characters(text: str, key: bytes, alphabets: list[str], back: bool = False) -> str:
    """Permute a text's characters within their alphabets; others stay in place."""
    at, digits, own = [], [], []
    for i, c in enumerate(text):
        alphabet = next((a for a in alphabets if c in a), None)
        if alphabet:
            at.append(i)
            digits.append(alphabet.index(c))
            own.append(alphabet)
    out = list(text)
    for i, d, a in zip(at, permute(digits, [len(a) for a in own], key, back), own):
        out[i] = a[d]
    return "".join(out)


def surrogate(kind: str, value: str, key: bytes, back: bool = False) -> str:
    """The surrogate of a value of one kind, or with ``back`` the value of a surrogate."""
    key = hashlib.sha256(key + kind.encode()).digest()
    if kind == "ip":
        return ".".join(map(str, permute([int(p) for p in value.split(".")], [256] * 4, key, back)))
    if kind == "secret":  # the label stays
        start = LABEL.match(value).end()
        label, value = value[:start], value[start:]
        if HEX_KEY.fullmatch(value):
            return label + replace_characters(value, key, HEX, back)
        while True:  # hexadecimal keys are taken by hexadecimal keys
            value = replace_characters(value, key, LETTERS, back)
            if not HEX_KEY.fullmatch(value):
                return label + value
    if kind == "phone":  # the country code stays
        code = re.match(r"\+\d{1,3}(?=[ (])|\+\d", value)[0]
        return code + replace_characters(value[len(code) :], key, ALPHABETS, back)
    if kind == "email":  # the top-level domain stays
        name, dot, top = value.rpartition(".")
        return replace_characters(name, key, ALPHABETS, back) + dot + top
    if kind == "name":
        title, *names = value.split(" ")
        return " ".join([title, *(name_surrogate(n, key, back) for n in names)])
    if kind == "iban":
        return iban_surrogate(value, key, back)
    if kind == "card" and check_digit_holds(value):  # the new number's check digit holds as well
        new = replace_characters(value[:-1], key, ALPHABETS, back)
        return next(new + d for d in "0123456789" if check_digit_holds(new + d))
    if kind == "ipv6":
        return replace_characters(value, key, HEX, back)
    while True:
        value = replace_characters(value, key, ALPHABETS, back)
        if kind != "card" or not check_digit_holds(value):
            return value


def name_surrogate(name: str, key: bytes, back: bool = False) -> str:
    """One word of a name: a listed first name for one of its own gender, any other word for a word of its form."""
    pool = next((p for p in FIRST_NAMES.values() if name in p), None)
    if pool:
        return pool[permute([pool.index(name)], [len(pool)], key, back)[0]]
    while True:  # listed first names are taken by listed first names
        name = replace_characters(name, key, LETTERS, back)
        if not any(name in p for p in FIRST_NAMES.values()):
            return name


def check_digit_holds(number: str) -> bool:
    """Whether a card number's last digit fits the others."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def iban_remainder(country: str, check: str, account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account.replace(" ", "") + country + check)) % 97


def is_iban(value: str) -> bool:
    return iban_remainder(value[:2], value[2:4], value[4:]) == 1


def iban_surrogate(value: str, key: bytes, back: bool = False) -> str:
    """Another account of the same country and format, with check digits that hold."""
    country, account = value[:2], replace_characters(value[4:], key, ALPHABETS, back)
    return f"{country}{98 - iban_remainder(country, '00', account):02d}{account}"


def replace_entities(text: str, key: bytes) -> tuple[str, int]:
    """The text with every detected entity replaced, and how many there were.

    A person found by their title is also replaced where the text names them
    without it, by the same names.
    """
    found, out, end = 0, [], 0
    matches = [m for m in ENTITY.finditer(text) if m.lastgroup != "iban" or is_iban(m[0])]
    people = {name for m in matches if m.lastgroup == "name" for name in m[0].split(" ")[1:] if len(name) > 2}
    mention = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(people, key=len, reverse=True)))})(?!\w)") if people else None
    name_key = hashlib.sha256(key + b"name").digest()

    def between(part: str) -> str:
        nonlocal found
        if mention is None:
            return part
        new, n = mention.subn(lambda m: name_surrogate(m[0], name_key), part)
        found += n
        return new

    for match in matches:
        new = surrogate(match.lastgroup, match[0], key)
        if surrogate(match.lastgroup, new, key, back=True) != match[0]:
            raise ValueError(f"a surrogate of kind {match.lastgroup} is not distinct")
        out += [between(text[end : match.start()]), new]
        found, end = found + 1, match.end()
    return "".join([*out, between(text[end:])]), found


ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern.replace(chr(92) + '1', '(?P=gap)').replace('([ -]?)', '(?P<gap>[ -]?)')})" for kind, pattern in DETECTORS.items()))


def _replace(batches: Iterator[pd.Series], key: bytes) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([(None, 0) if t is None else replace_entities(t, key) for t in batch], columns=["replaced_text", "n_entities"])


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with personal data replaced, and n_entities; null texts stay null.

    The same key gives the same surrogates in every run; keep it secret, as it
    also turns surrogates back.
    """
    made = with_results(docs, ["doc_id"], "text", partial(_replace, key=key.encode()), "replaced_text string, n_entities int")
    return made.select("doc_id", made["replaced_text"].alias("text"), "n_entities")


def replace_in_column(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in text replaced; every other column stays as it is, whatever its name."""
    places = [f"column_{i}" for i in range(len(docs.columns))]
    text = places[docs.columns.index("text")]
    made = with_results(docs.toDF(*places), places, text, partial(_replace, key=key.encode()), "replaced_text string, n_entities int")
    return made.select(*[F.col("replaced_text" if place == text else place).alias(name) for place, name in zip(places, docs.columns)])
