"""Personal data replaced by made-up values of the same kind.

Every surrogate follows from the original value and a secret key alone, so
one person, address or number gets the same surrogate in all documents,
without a lookup table.  Values keep their format: names, numbers, addresses
and secrets go through a keyed permutation of all values of that format, so
two different originals never meet in one surrogate.  A permuted value that
would collide with another kind, or lose its type, is permuted again.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from hashlib import blake2b, shake_256
from ipaddress import ip_address

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Given names by script and gender. A name is exchanged within its own list.
GIVEN_NAMES = {
    ("latin", "female"): "Anna Maria Laura Sofia Julia Emma Olivia Sarah Alice Clara Elena Lucia Carmen Ines Marta "
    "Claire Camille Juliette Margot Sophie Hannah Greta Katrin Ingrid Petra Emily Jessica Linda Susan Karen",
    ("latin", "male"): "John James Robert Michael William David Thomas Daniel Peter Paul Carlos Miguel Javier Pablo "
    "Diego Pierre Jacques Louis Antoine Henri Hans Klaus Stefan Jürgen Matthias Andrew Kevin Brian George Edward",
    ("cyrillic", "female"): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия",
    ("cyrillic", "male"): "Иван Сергей Андрей Дмитрий Алексей Николай Михаил Владимир Павел Олег",
}
GIVEN_NAMES = {group: names.split() for group, names in GIVEN_NAMES.items()}
GROUP_OF = {name: group for group, names in GIVEN_NAMES.items() for name in names}

# Forms of address that a surname follows.
TITLES = "Mr. Mrs. Ms. Dr. Prof. Herr Frau Señor Señora Monsieur Madame Mme Господин Госпожа".split()

# Vowels and consonants, which surnames exchange among themselves, and the Cyrillic endings that tell gender.
NAME_LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеёиоуыэюя", "бвгджзклмнпрстфхцчшщ")
ENDINGS = ("ова", "ева", "ина", "ов", "ев", "ин")

CAPITAL = r"[A-ZÀ-ÖØ-ÞА-ЯЁ](?:\w|['’-](?!s\b)(?=\w))+"
EMAIL = re.compile(r"(?<![\w.+%-])[\w.+%-]+@(?:[\w-]+\.)+[A-Za-z]{2,}")

# What only people are said to do, and what comes before a person's name, whatever the name is.
BEFORE_NAME = (
    "my name is|dear|sincerely,|regards,|author:|name:|from:|ich heiße|mein Name ist|me llamo|mi nombre es|je m'appelle|mon nom est|меня зовут"
).split("|")
AFTER_NAME = "was born|is married|lives in|wohnt in|wurde geboren|vive en|nació|habite à|est née?|родил(?:ся|ась)|живёт в"
# Words before a given name that make it a place, and capitals that begin no name of a person.
PLACE = ("St. ", "St ", "Saint ", "Saint-", "San ", "Santa ", "São ", "Sankt ", "Port ", "Fort ", "Lake ", "Mount ")
NO_NAME = "St|Saint|San|Santa|Port|Fort|Lake|Mount|New|The|All|Our|Sir|Madam|Customer|Hiring|Support|Sales|Team"
FULL_NAME = rf"(?<!\w)(?!(?:{NO_NAME})\b)({CAPITAL}) ({CAPITAL})"

# All groups are names. The first condition passes over most of a text quickly.
PEOPLE = re.compile(
    rf"(?=[A-ZÀ-ÖØ-ÞА-ЯЁ])(?<![^\W_])(?:(?:{'|'.join(map(re.escape, TITLES))})\s+({CAPITAL})(?:\s+({CAPITAL}))?"
    rf"|{''.join(f'(?<!{re.escape(p)})' for p in PLACE)}({'|'.join(GROUP_OF)})\s+({CAPITAL})"
    rf"|(?:{'|'.join(rf'(?<=(?i:{re.escape(cue)})\s)' for cue in BEFORE_NAME)}){FULL_NAME}"
    rf"|{FULL_NAME}(?= (?:{AFTER_NAME})\b| ?[<(]{EMAIL.pattern}[>)]))"
)
# Access keys, whose prefix tells who issued them.
ACCESS_KEY = re.compile(r"(?:AKIA(?=[0-9A-Z]{16}(?!\w))|gh[pousr]_(?=\w{36})|sk-(?=\w{20}))\w+")
PREFIX = re.compile("AKIA|gh[pousr]_|sk-")
NUMBERS = re.compile(
    r"(?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w))"
    r"|(?P<card>(?<![\w+.-])[3-6]\d{3}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}(?![\w-]))"
    r"|(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:(?! (?:\d{1,3}\.){3}\d)[ .-]?\d{2,4}){2,4}(?!\w)"
    r"|(?<![\w+])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\w))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    rf"|(?P<secret>(?<!\w){ACCESS_KEY.pattern}(?!\w))"
)

# Words that a secret follows, in any case. The nouns are everyday words too: a bare word after
# one of them is a secret only if it has a digit or follows `=` directly.
KEYWORDS = ("password", "passwd", "pwd", "api_key", "api-key", "apikey")
NOUNS = ("secret_access_key", "secret_key", "secret", "token")
NUMBERS_AND_SECRETS = re.compile(
    rf"(?i:{'|'.join(KEYWORDS)}|(?P<noun>{'|'.join(NOUNS)}))[\"']?[ \t]*(?:=>|:?=|:)[ \t]*[\"']?"
    r"(?P<value>(?<=\")[^\s\"][^\"\n]{5,}(?=\")|(?<=')[^\s'][^'\n]{5,}(?=')"
    r"|(?(noun)(?:(?<=\w=)|(?<=[\"'])|(?=[^\s\"']*\d)))[^\s\"']{6,})"
    rf"|{NUMBERS.pattern}"
)
DIGIT = re.compile(r"\d")

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"


def _mix(values: list[int], sizes: list[int], key: bytes, kind: str, undo: bool = False) -> list[int]:
    """A keyed permutation of all lists of numbers with values[i] < sizes[i], or its inverse.

    Each step adds a keyed hash of one half to the other.
    """
    values, half = list(values), len(values) // 2
    for step in (3, 2, 1, 0) if undo else (0, 1, 2, 3):
        moved = range(half) if step % 2 else range(half, len(values))
        fixed = values[half:] if step % 2 else values[:half]
        seed = blake2b(repr((kind, step, fixed, sizes)).encode(), key=key).digest()
        noise = shake_256(seed).digest(4 * len(moved))
        for n, i in enumerate(moved):
            add = int.from_bytes(noise[4 * n : 4 * n + 4], "big")
            values[i] = (values[i] - add if undo else values[i] + add) % sizes[i]
    return values


def _exchange(values: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """Mix, count one up, and mix back: a keyed permutation that comes round only after all values."""
    values = _mix(values, sizes, key, kind)
    for i, size in enumerate(sizes):
        values[i] = (values[i] + 1) % size
        if values[i]:
            break
    return _mix(values, sizes, key, kind, undo=True)


def _is_hexadecimal(text: str) -> bool:
    return len(text) >= 12 and not set(text) - set("0123456789abcdef") and not text.isdigit()


def _permuted(text: str, sets: tuple[str, ...], key: bytes, kind: str, ok: Callable[[str], bool]) -> str:
    """Characters of each set become others of the same set; the rest stays.

    ok must hold for the original. Values that fail it are permuted again,
    so those that pass are still exchanged one for one.
    """
    places = [(i, s) for i, c in enumerate(text) for s in sets if c in s]
    if not places:
        return text
    sizes, out = [len(s) for _, s in places], list(text)
    values = [s.index(text[i]) for i, s in places]
    while True:
        values = _exchange(values, sizes, key, kind)
        for (i, s), v in zip(places, values):
            out[i] = s[v]
        if ok(new := "".join(out)):
            return new


def _same_shape(text: str, key: bytes, kind: str, ok: Callable[[str], bool] = lambda _: True) -> str:
    """Letters become letters of the same case and digits digits; hexadecimal numbers stay hexadecimal."""
    hexadecimal = _is_hexadecimal(text)
    sets = (DIGITS + "abcdef",) if hexadecimal else (LOWER, UPPER, DIGITS)
    return _permuted(text, sets, key, kind, lambda new: _is_hexadecimal(new) == hexadecimal and ok(new))


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def _email(value: str, key: bytes) -> str:
    user, _, domain = value.lower().rpartition("@")
    labels, _, top = domain.rpartition(".")
    return f"{_same_shape(user, key, 'user')}@{_same_shape(labels, key, 'domain')}.{top}"


def _card(value: str, key: bytes) -> str:
    """The issuer digit and the state of the check digit stay."""
    plain = re.sub(r"\D", "", value)
    valid = _luhn(plain)
    digits = iter(plain[0] + _same_shape(plain[1:], key, "card", lambda rest: _luhn(plain[0] + rest) == valid))
    return re.sub(r"\d", lambda _: next(digits), value)


def _iban(value: str, key: bytes) -> str:
    """The country stays, and so does whether the check digits are right."""
    plain = value.replace(" ", "")
    country, rest = plain[:2], plain[2:]

    def check(account: str) -> str:
        number = "".join(str(int(c, 36)) for c in f"{account}{country}00")
        return f"{98 - int(number) % 97:02d}"

    if check(rest[2:]) == rest[:2]:
        account = _same_shape(rest[2:], key, "iban" + country)
        new = check(account) + account
    else:
        new = _same_shape(rest, key, "iban" + country, lambda other: check(other[2:]) != other[:2])
    characters = iter(country + new)
    return re.sub(r"\w", lambda _: next(characters), value)


def _phone(value: str, key: bytes) -> str:
    """The country code and the punctuation stay."""
    code = re.match(r"\+(?:\d{1,3}(?=\D)|\d)|", value)[0]
    plain = re.sub(r"\D", "", value[len(code) :])
    digits = iter(_same_shape(plain, key, "phone" + code, lambda new: (new[0] > "1") == (plain[0] > "1")))
    return code + re.sub(r"\d", lambda _: next(digits), value[len(code) :])


def _ip(value: str, key: bytes) -> str:
    """Private addresses stay private and public ones public."""
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return _same_shape(value, key, "dotted")
    private = ip_address(".".join(map(str, parts))).is_private
    while True:
        parts = _exchange(parts, [256] * 4, key, "ip")
        new = ".".join(map(str, parts))
        if ip_address(new).is_private == private:
            return new


def _given(name: str, key: bytes) -> str:
    """Another name of the same list, by a keyed order of the list: a one-for-one exchange."""
    names = sorted(GIVEN_NAMES[GROUP_OF[name]], key=lambda n: blake2b(n.encode(), key=key).digest())
    return names[(names.index(name) + 1) % len(names)]


def _ending(name: str) -> str:
    return next((e for e in ENDINGS if name.endswith(e)), "")


def _surname(name: str, key: bytes) -> str:
    """A name with vowels, consonants, capitals and Cyrillic ending in the same places.

    Both genders of a Cyrillic surname share their stem.  No surname becomes
    one of GIVEN_NAMES, so all people stay apart.
    """
    ending = _ending(name)
    stem = name[: len(name) - len(ending)]

    def cased(lower: str) -> str:
        return "".join(c.upper() if old.isupper() else c for c, old in zip(lower, stem)) + ending

    lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in stem)
    return cased(_permuted(lower, NAME_LETTERS, key, "surname", lambda new: _ending(new + ending) == ending and cased(new) not in GROUP_OF))


def _secret(value: str, key: bytes) -> str:
    """Access keys keep their prefix.

    Hexadecimal numbers in capitals get the surrogate of their lower-case
    spelling, in capitals.
    """
    if ACCESS_KEY.fullmatch(value):
        prefix = PREFIX.match(value)[0]
        return prefix + _secret(value[len(prefix) :], key)

    def capital_hexadecimal(text: str) -> bool:
        return text.isupper() and _is_hexadecimal(text.lower())

    if capital_hexadecimal(value):
        return _same_shape(value.lower(), key, "secret").upper()
    return _same_shape(value, key, "secret", lambda new: not capital_hexadecimal(new) and not ACCESS_KEY.fullmatch(new))


SHAPED = {"email": _email, "card": _card, "phone": _phone, "ip": _ip, "iban": _iban, "secret": _secret}


def _people(text: str, key: bytes) -> dict[str, str]:
    """The surrogate of each name in the text that belongs to a full name or follows a title."""
    found = {name for m in PEOPLE.finditer(text) for name in m.groups() if name}
    return {name: _given(name, key) if name in GROUP_OF else _surname(name, key) for name in found}


def replace_private(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with surrogates, and the kind of each replaced entity."""
    kinds: list[str] = []

    def put(kind: str, new: str) -> str:
        kinds.append(kind)
        return new

    names = _people(text, key)
    if "@" in text:
        text = EMAIL.sub(lambda m: put("email", _email(m[0], key)), text)

    def number(m: re.Match) -> str:
        kind = m.lastgroup if m.lastgroup != "gap" else "card"
        if kind == "value":
            return secret(m)
        shaped = SHAPED.get(kind)
        return put(kind, shaped(m[0], key) if shaped else _same_shape(m[0], key, kind))

    def secret(m: re.Match) -> str:
        """The keyword stays. A value of another kind changes as it does elsewhere; addresses have changed already."""
        value = m["value"].rstrip(".,;:!?)]}")
        start = m.start("value") - m.start()
        if EMAIL.fullmatch(value):
            return m[0]
        known = NUMBERS.fullmatch(value)
        new = number(known) if known else put("secret", _secret(value, key))
        return m[0][:start] + new + m[0][start + len(value) :]

    lower = text.lower()
    if any(word in lower for word in KEYWORDS + NOUNS):
        text = NUMBERS_AND_SECRETS.sub(number, text)
    elif DIGIT.search(text):
        text = NUMBERS.sub(number, text)
    if names:
        every = re.compile(rf"(?<![\w@])(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?![\w@])")
        text = every.sub(lambda m: put("person", names[m[0]]), text)
    return text, kinds


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """docs with personal data in `text` replaced, and a column `replaced` with the kind of each replacement.

    Finds email addresses, phone, card, bank account and social security
    numbers, IP addresses, passwords and access keys, and people, whose later
    mentions by one name change alike.  People are found by a title, by a
    common given name before a surname, or by a full name of any kind that
    stands where only people do: after "My name is", before "was born", or
    next to its email address.  Given names that are not in GIVEN_NAMES keep
    their script and shape, but not their gender.
    Surrogates depend on the value and `key`, so mentions of one entity agree
    across documents, and two entities never get the same surrogate.

    Null texts stay null and texts without personal data stay as they are.
    All other columns pass through, except that a column `replaced` of docs
    is overwritten.  An empty table gives an empty result.
    """
    secret = blake2b(key.encode()).digest()[:64]

    @F.pandas_udf("text string, kinds array<string>")
    def replace(text: pd.Series) -> pd.DataFrame:
        rows = [replace_private(t, secret) if t else (t, []) for t in text]
        return pd.DataFrame(rows, columns=["text", "kinds"])

    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("text", "replaced"))).alias("kept"), replace("text").alias("new"))
    columns = {c: F.col(f"kept.`{c}`") for c in docs.columns if c not in ("text", "replaced")}
    columns["text"], order = F.col("new.text"), [c for c in docs.columns if c != "replaced"]
    return row.select(*(columns[c].alias(c) for c in order), F.col("new.kinds").alias("replaced"))
