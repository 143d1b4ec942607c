"""Replacing personal values in texts by pseudonyms of the same format.

A found value is taken apart into its format (separators, letter case, fixed prefixes) and a number.  A keyed
Feistel network permutes the numbers of that format, and the result is written back into the format.  So a card
number becomes another valid card number and a date another date; equal values get equal pseudonyms in every
document, also when they are spaced differently; and different values never share one.  Who holds the key can
reverse it; nobody else can.

Replaced are: payment cards with a right check digit, bank accounts (IBAN) with right check digits, social security
numbers, phone numbers, dates from 1900 to 2099 (in digits, or with an English month name), e-mail addresses, IPv4 addresses, access keys, and values given as
a password, token, secret or API key.  Numbers that fail their check stay as they are.  A null text stays null.
"""

from __future__ import annotations

import hashlib
import re
import secrets
import string
from collections.abc import Callable
from datetime import date
from functools import cache
from unicodedata import category

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

ROUNDS = 8

MONTHS = "January February March April May June July August September October November December".split()
# Names in full or cut to three letters, and "Sept".
_MONTH = "(?i:" + "|".join([*MONTHS, "Sept", *(m[:3] for m in MONTHS)]) + r")\b\.?"

# Letters, digits and underscores of any script, with accents that stand behind their letter.
_WORD = r"\w\u0300-\u036F"

PATTERN = re.compile(
    r"""
    (?P<email>(?<![WORD.+-])[WORD.+-]+@(?:[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|[WORD-]+(?:\.[WORD-]+)+))
  | (?P<iban>(?<!\w)[A-Z]{2}\d\d(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?(?!\w))
  | (?<!\w)(?:AKIA|ASIA|ghp_|sk-)(?P<access_key>[A-Za-z0-9]{16,})
  | (?i:pass(?:word|wd)|token|secret|api[_-]?key)\ ?[=:]\ ?["']?(?P<secret>[WORD+/.-]{6,})
  | (?P<iso_date>(?<![\w./-])(?:19|20)\d\d(?P<iso_mark>[./-])\d{1,2}(?P=iso_mark)\d{1,2}(?:(?=T\d)|(?![\w-])))
  | (?P<date>(?<![\w./])\d{1,2}(?P<mark>[./-])\d{1,2}(?P=mark)(?:19|20)\d\d(?!\w))
  | (?P<written_date>(?<!\w)(?:MONTH\s*\d{1,2}(?:st|nd|rd|th)?\b|\d{1,2}(?:st|nd|rd|th)?\s+(?:of\s+)?MONTH),?\s*(?:19|20)\d\d(?!\w))
  | (?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
  | (?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))
  | (?P<card>(?<![\w-])(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{4}[ ]\d{6}[ ]\d{5})(?!\w))
  | (?:(?<!\w)\+\d{1,3}[ .-]?)?(?P<phone>(?<![\w(])(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w))
  | (?<!\w)\+\d{1,2}[ .-]?(?P<phone_abroad>\d(?:[ .-]?\d){6,12})(?!\w)
    """.replace("MONTH", _MONTH).replace("WORD", _WORD),
    re.VERBOSE,
)
# Every value above holds a digit, an at sign, or follows one of these marks.
HINT = re.compile(r"[0-9@=:]|AKIA|ASIA|ghp_|sk-")

FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, tweak: str, allowed: Callable[[int], bool] = lambda v: True) -> int:
    """The place of ``value`` in a keyed permutation of the ``allowed`` numbers below ``size``.

    The network permutes a power of four not far above ``size``; results outside the allowed numbers are permuted
    again, which keeps the whole a permutation.
    """
    half = max((size - 1).bit_length() + 1 >> 1, 1)
    mask, width = (1 << half) - 1, (half + 7) // 8
    person = hashlib.blake2b(f"{tweak}:{size}".encode(), digest_size=16).digest()
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            digest = b"".join(
                hashlib.blake2b(right.to_bytes(width), key=key, person=person, salt=bytes([i, j])).digest()
                for j in range(width // 64 + 1)
            )
            left, right = right, left ^ (int.from_bytes(digest) & mask)
        value = left << half | right
        if value < size and allowed(value):
            return value


@cache
def alphabet(char: str) -> str:
    """The characters that may take the place of a lower-case letter or a digit: a to z, 0 to 9, or, in other scripts, those of
    its kind among its neighbours in Unicode."""
    if char.isascii():
        return string.digits if char.isdigit() else string.ascii_lowercase
    first = ord(char) & ~0x7F
    near = map(chr, range(max(first, 0x80), first + 0x80))
    same = lambda c: category(c) == category(char) and (c.upper() == c) == (char.upper() == char) and c.upper().lower() == c
    found = "".join(c for c in near if same(c))
    return found if char in found else char


def _characters(text: str, key: bytes, tweak: str, hexadecimal: bool = False) -> str:
    """Permute the letters and digits of ``text``, each within its alphabet; everything else, and letter case, is format."""
    lower = [c.lower() if len(c.lower()) == 1 else c for c in text]
    places = [i for i, c in enumerate(lower) if c.isalnum()]
    alphabets = ["abcdef" if hexadecimal and lower[i].isalpha() else alphabet(lower[i]) for i in places]
    value, size = 0, 1
    for i, letters in zip(places, alphabets):
        value, size = value * len(letters) + letters.index(lower[i]), size * len(letters)
    if size == 1:
        return text
    shape = "".join(letters[0] for letters in alphabets)
    value = permute(value, size, key, f"{tweak}:{shape}")
    out = list(text)
    for i, letters in zip(reversed(places), reversed(alphabets)):
        value, new = divmod(value, len(letters))
        out[i] = letters[new].upper() if text[i] != lower[i] else letters[new]
    return "".join(out)


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced, one by one."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in text)


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def check_digit(digits: str) -> str:
    """The digit that completes a card number."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        doubled = int(c) * (2 - i % 2)
        total += doubled - 9 * (doubled > 9)
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    body = digits[:-1]
    if check_digit(body) != digits[-1] or not int(digits):
        return None
    new = f"{permute(int(body), 10 ** len(body), key, 'card', bool):0{len(body)}d}"
    return _refill(text, new + check_digit(new))


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


# Characters of an account number by country.
_BY_LENGTH = """
15 NO|16 BE|18 DK FI FK FO GL NL SD|19 MK SI|20 AT BA EE KZ LT LU MN XK|21 CH HR LI LV|22 BG BH CR DE GB GE IE ME RS VA
23 AE GI IL IQ OM SO TL|24 AD CZ ES MD PK RO SA SE SK TN VG|25 LY PT ST|26 IS TR|27 BI DJ FR GR IT MC MR SM
28 AL AZ BY CY DO GT HN HU LB NI PL SV|29 BR EG PS QA UA|30 JO KW MU YE|31 MT SC|32 LC|33 RU
"""
IBAN_LENGTHS = {c: int(n) for n, *countries in map(str.split, re.split(r"[|\n]", _BY_LENGTH.strip())) for c in countries}


def _account(text: str) -> str | None:
    """The account number that ``text`` begins with; a word in capitals may follow it."""
    ends = [i + 1 for i, c in enumerate(text) if c != " "]
    for length in (IBAN_LENGTHS.get(text[:2], 0), len(ends)):
        if 15 <= length <= min(len(ends), 34):
            end = ends[length - 1]
            if text[end : end + 1] in ("", " ") and _iban_rest(text[:end].replace(" ", "")) == 1:
                return text[:end]
    return None


def _iban(text: str, key: bytes) -> str:
    plain = text.replace(" ", "")
    account = _characters(plain[4:], key, f"iban{plain[:2]}")
    new = iter(f"{plain[:2]}{98 - _iban_rest(plain[:2] + '00' + account):02d}{account}")
    return "".join(c if c == " " else next(new) for c in text)


def _ssn_valid(value: int) -> bool:
    area, group, serial = value // 10**6, value // 10**4 % 100, value % 10**4
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _ssn(text: str, key: bytes) -> str | None:
    value = int(_digits(text))
    if not _ssn_valid(value):
        return None
    return _refill(text, f"{permute(value, 10**9, key, 'ssn', _ssn_valid):09d}")


def _day(year: str, month: str, day: str) -> int | None:
    try:
        return date(int(year), int(month), int(day)).toordinal() - FIRST_DAY
    except ValueError:
        return None


def _after_twelfth(day: int) -> bool:
    return date.fromordinal(FIRST_DAY + day).day > 12


def _new_day(day: int, key: bytes) -> date:
    """The date that stands for another in all forms.  Days after the 12th map to such days, as only these can be told from
    months wherever the month may come first."""
    same = lambda v: _after_twelfth(v) == _after_twelfth(day)
    return date.fromordinal(FIRST_DAY + permute(day, LAST_DAY - FIRST_DAY + 1, key, "date", same))


def _in_digits(parts: list[str], new: list[int], mark: str) -> str:
    """``new`` with as many digits as ``parts``, or without leading zeros if one of those has a single digit."""
    width = min(map(len, parts))
    return mark.join(f"{n:0{width}d}" for n in new)


def _iso_date(text: str, key: bytes) -> str | None:
    mark = text[4]
    parts = text.split(mark)
    if (day := _day(*parts)) is None:
        return None
    new = _new_day(day, key)
    return _in_digits(parts, [new.year, new.month, new.day], mark)


def _date(text: str, key: bytes) -> str | None:
    """Day first; month first where only that gives a date."""
    mark = next(c for c in text if not c.isdigit())
    first, second, year = parts = text.split(mark)
    if (day := _day(year, second, first)) is not None:
        new = _new_day(day, key)
        return _in_digits(parts, [new.day, new.month, new.year], mark)
    if (day := _day(year, first, second)) is not None:
        new = _new_day(day, key)
        return _in_digits(parts, [new.month, new.day, new.year], mark)
    return None


def _written_date(text: str, key: bytes) -> str | None:
    name = re.search(_MONTH, text)[0].rstrip(".")
    month = next(i for i, m in enumerate(MONTHS) if m[:3].lower() == name[:3].lower())
    day = _day(text[-4:], str(month + 1), re.search(r"\d+", text)[0])
    if day is None:
        return None
    new = _new_day(day, key)
    new_name = MONTHS[new.month - 1] if name.lower() == MONTHS[month].lower() else MONTHS[new.month - 1][:3]
    new_name = new_name.upper() if name.isupper() else new_name.lower() if name.islower() else new_name
    ending = "th" if 10 < new.day < 14 else {1: "st", 2: "nd", 3: "rd"}.get(new.day % 10, "th")
    day_text = lambda m: f"{new.day}{ending if m[1] else ''}"
    return re.sub(r"\d+(st|nd|rd|th)?", day_text, text[:-4], count=1).replace(name, new_name, 1) + str(new.year)


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts)), 1 << 32, key, "ip")
    return ".".join(map(str, value.to_bytes(4)))


def _phone(text: str, key: bytes) -> str:
    digits = _digits(text)
    return _refill(text, f"{permute(int(digits), 10 ** len(digits), key, 'phone'):0{len(digits)}d}")


def _secret(text: str, key: bytes) -> str:
    is_hex = re.fullmatch(r"[0-9a-fA-F]+", text) is not None
    if is_hex:
        return _characters(text, key, "hex", hexadecimal=True)
    while True:  # on until the result isn't hexadecimal either
        text = _characters(text, key, "secret")
        if re.fullmatch(r"[0-9a-fA-F]+", text) is None:
            return text


WRITERS: dict[str, Callable[[str, bytes], str | None]] = {
    "email": lambda text, key: _characters(text, key, "email"),
    "iban": _iban,
    "access_key": lambda text, key: _characters(text, key, "access-key"),
    "secret": _secret,
    "iso_date": _iso_date,
    "date": _date,
    "written_date": _written_date,
    "ssn": _ssn,
    "ip": _ip,
    "card": _card,
    "phone": _phone,
    "phone_abroad": _phone,
}


def replace_values(text: str, key: bytes) -> tuple[str, int]:
    """The text with every personal value replaced, and how many there were."""
    out, done, found, at = [], 0, 0, 0
    while m := PATTERN.search(text, at):
        kind = next(k for k in WRITERS if m[k] is not None)
        value, start, at = m[kind], m.start(kind), m.end()
        if kind == "iban":
            value = _account(value)
            at = start + len(value or "AA00")  # what follows may hold other values
        new = value and WRITERS[kind](value, key)
        if new is not None:
            out += text[done:start], new
            done = start + len(value)
            found += 1
    return ("".join(out) + text[done:], found) if found else (text, 0)


_session_keys: dict[str, bytes] = {}


def session_key(spark: SparkSession) -> bytes:
    """The secret key, 16 to 64 bytes, from the file that the setting ``spark.postline.pseudonymKeyFile`` names.

    Spark logs its settings, so the key itself never is one.  The file is only read here, by the driver.  Without the setting a
    random key is made for the application: values then stay linked within it, and nobody can reverse them later.
    """
    path = spark.conf.get("spark.postline.pseudonymKeyFile", None)
    if path:
        with open(path, "rb") as f:
            return f.read().strip()
    return _session_keys.setdefault(spark.sparkContext.applicationId, secrets.token_bytes(32))


def pseudonymized(text: Column | str, key: bytes) -> Column:
    """A struct of the new ``text`` and ``n_values``, the number of values replaced."""
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")

    @arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_values", T.LongType())]))
    def rewrite(texts: pa.Array) -> pa.Array:
        rows = [replace_values(t, key) if t and HINT.search(t) else (t, 0) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())],
            names=["text", "n_values"],
        )

    return rewrite(text)


def pseudonymize(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the personal values in column ``text`` replaced; no row or other column changes."""
    return docs.withColumn(text, pseudonymized(text, key)["text"])
