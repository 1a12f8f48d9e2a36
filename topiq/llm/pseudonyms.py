"""Format-preserving pseudonyms for personal data in texts.

Card and account numbers, phone numbers, network addresses, e-mail addresses,
dates and access tokens are recognised, validated and replaced by a keyed
permutation of the values of the same format.  A card number becomes another
valid card number and a date another date, and equal values become equal
pseudonyms in every document, however they are spaced.  Without the key a
pseudonym cannot be turned back.
"""

from __future__ import annotations

import datetime
import re
import secrets
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "spark.topiq.pseudonym.key"
ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1), datetime.date(2099, 12, 31)

# What may follow a phone number after a space without being a part of it.
OTHER_NUMBER = (r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)|\d{4}-\d{2}-\d{2}(?!\d)"
                r"|\d{1,2}(?P<dot>[/.-])\d{1,2}(?P=dot)\d{4}(?!\d)"
                r"|(?:\d{4}[ -]){3}\d{1,7}(?![ -]?\d)|\d{4}[ -]\d{6}[ -]\d{5}(?!\d)"
                r"|\d{3}-\d{2}-\d{4}(?!\d)|(?:\d{3}[.-]){2}\d{4}(?!\d)")

PATTERNS = {
    "secret": r"""\b(?:token|secret|password|passwd|api[_-]?key)["']?\s*[=:]\s*["'][^"'\s]{8,}["']"""
              r"|\b[0-9a-f]{32,128}\b|\bAKIA[0-9A-Z]{16}\b",
    # A name has 64 characters at most; without the bound long runs would be read again and again.
    "email": r"[a-z0-9][a-z0-9._%+-]{0,63}@[a-z0-9-]+(?:\.[a-z0-9-]+)*\.[a-z]{2,}",
    "iban": r"\b[a-z]{2}\d{2}(?: ?[a-z0-9]{4}){2,7}(?: ?[a-z0-9]{1,3})?\b",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}(?P<mark>[/.-])\d{1,2}(?P=mark)\d{4})(?![\d/-])",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}"
            r"|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:(?:(?: (?!" + OTHER_NUMBER + r")|[.-]?)\d{2,4}){2,4}"
             r"|(?:[ .-]?\d{2,4}){2,4})(?!\d)"
             r"|(?<!\d)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)",
    "person_number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
FOUND = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items()), re.IGNORECASE)
LIKELY_LINE = re.compile("[0-9@=:]")

# Characters of an account number, by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

# Country codes of two digits; 1 and 7 have one, all others three.
TWO_DIGIT_CODES = set("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 "
                      "60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())

# Most digits after the country code, where a country sets them; all digits are at most 15.
PHONE_DIGITS = {code: digits for digits, codes in {
    8: "45 47 65", 9: "33 34 41 31 32 48 61 351 353 380 420 421 972",
    10: "1 7 20 27 30 44 46 52 57 63 66 82 90 91 92 358", 11: "55 81 86"}.items()
    for code in codes.split()}


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the integers below ``size``, by a Feistel network.

    The network permutes the next power of four; results beyond ``size`` are
    permuted again until one lies below it.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, name = (1 << half) - 1, f"{kind} {size} ".encode()
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            data = name + bytes([i]) + right.to_bytes((half + 7) // 8, "big")
            mixed = int.from_bytes(blake2b(data, key=key, digest_size=min(64, half // 8 + 9)).digest())
            left, right = right, left ^ (mixed & mask)
        value = left << half | right
        if value < size:
            return value


def _permute_characters(text: str, key: bytes, kind: str, hexadecimal: bool = False) -> str:
    """Digits to digits and letters to letters; case and other characters stay."""
    alphabets = [("0123456789abcdef" if hexadecimal else "0123456789" if c.isdigit() else
                  "abcdefghijklmnopqrstuvwxyz") if c.isascii() and c.isalnum() else "" for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text.lower(), alphabets, strict=True):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value, out = permute(value, size, key, kind), []
    upper = text.isupper()
    for c, alphabet in zip(reversed(text), reversed(alphabets), strict=True):
        if alphabet:
            value, i = divmod(value, len(alphabet))
            c = alphabet[i].upper() if c.isupper() or hexadecimal and upper else alphabet[i]
        out.append(c)
    return "".join(reversed(out))


def _put_digits(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return re.sub(r"\d", lambda _: next(new), text)


def luhn_digit(digits: str) -> str:
    """Check digit that makes ``digits`` a valid card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    size = 10 ** (len(digits) - 1)
    body = f"{permute(int(digits[:-1]), size, key, 'card'):0{len(digits) - 1}d}"
    return _put_digits(text, body + luhn_digit(body))


def _iban_rest(country: str, body: str) -> int:
    return int("".join(str(int(c, 36)) for c in body + country + "00")) % 97


def _is_iban(text: str) -> bool:
    plain = text.replace(" ", "").upper()
    return (len(plain) == IBAN_LENGTHS.get(plain[:2], len(plain)) and len(plain) > 4
            and int(plain[2:4]) == 98 - _iban_rest(plain[:2], plain[4:]))


def _iban(text: str, key: bytes) -> str:
    plain = text.replace(" ", "").upper()
    country, body = plain[:2], plain[4:]
    body = _permute_characters(body, key, "iban " + country)
    new = iter(f"{country}{98 - _iban_rest(country, body):02d}{body}")
    return "".join(c if c == " " else next(new) for c in text)


def _address(text: str, key: bytes) -> str | None:
    parts = [int(part) for part in text.split(".")]
    if max(parts) > 255:
        return None
    new = permute(int.from_bytes(bytes(parts)), 1 << 32, key, "address")
    return ".".join(map(str, new.to_bytes(4)))


def _date(text: str, key: bytes) -> str | None:
    numbers, marks = [int(n) for n in re.findall(r"\d+", text)], re.findall(r"\D", text)
    for order in ((0, 1, 2),) if numbers[0] > 31 else ((2, 1, 0), (2, 0, 1)):
        try:
            day = datetime.date(*(numbers[i] for i in order))
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        days = (LAST_DAY - FIRST_DAY).days + 1
        new = FIRST_DAY + datetime.timedelta(permute((day - FIRST_DAY).days, days, key, "date"))
        width = 1 if re.search(r"(?<!\d)\d(?!\d)", text) else 2  # days and months may go without 0
        parts = dict(zip(order, (f"{new.year:04d}", f"{new.month:0{width}d}",
                                 f"{new.day:0{width}d}"), strict=True))
        return marks[0].join(parts[i] for i in range(3))
    return None


def _code_length(digits: str) -> int:
    """Digits of the country code that an international number begins with."""
    return 1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_CODES else 3


def _phone(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    # The country code tells no person and stays, wherever the gaps are.
    code = digits[:_code_length(digits)] if text[0] == "+" else ""
    rest = digits[len(code):]
    new = permute(int(rest), 10 ** len(rest), key, "phone")
    return _put_digits(text, f"{code}{new:0{len(rest)}d}")


def _person_number(text: str, key: bytes) -> str:
    digits = text.replace("-", "")
    return _put_digits(text, f"{permute(int(digits), 10 ** 9, key, 'person'):09d}")


def _email(text: str, key: bytes) -> str:
    name, _, ending = text.rpartition(".")
    return f"{_permute_characters(name, key, 'email')}.{ending}"


def _secret(text: str, key: bytes) -> str:
    quoted = re.search(r"""(?<=["'])[^"'\s]{8,}(?=["']$)""", text)
    start, value = (quoted.start(), quoted[0]) if quoted else (0, text)
    hexadecimal = re.fullmatch("[0-9a-fA-F]+", value) is not None
    return text[:start] + _permute_characters(value, key, "secret", hexadecimal) + (
        text[start + len(value):])


REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "secret": _secret, "email": _email, "iban": _iban, "address": _address, "date": _date,
    "card": _card, "phone": _phone, "person_number": _person_number}


def _is_phone(text: str) -> bool:
    digits = re.sub(r"\D", "", text)
    if text[0] != "+":
        return True
    code = next((digits[:n] for n in (1, 2, 3) if digits[:n] in PHONE_DIGITS), "")
    longest = len(code) + PHONE_DIGITS[code] + ("(0)" in text) if code else 15
    return 6 <= len(digits) <= longest


# A pattern with gaps may take in what follows; the value is the longest beginning that is whole.
WHOLE: dict[str, Callable[[str], bool]] = {"iban": _is_iban, "phone": _is_phone}


def _value(kind: str, text: str) -> str | None:
    """``text``, or its longest beginning up to a gap, that is a whole value; None if none is.

    A phone number longer than its country's others stays one, up to 15 digits.
    """
    if kind not in WHOLE:
        return text
    otherwise = text if kind == "phone" and sum(map(str.isdigit, text)) <= 15 else None
    ends = [len(text), *(gap.start() for gap in re.finditer("[ .-]", text))]
    return next((text[:end] for end in sorted(ends, reverse=True) if WHOLE[kind](text[:end])),
                otherwise)


@lru_cache(1 << 14)
def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The value of the same format that stands for ``value``; None if it is not valid."""
    return REPLACE[kind](value, key)


def _replace_in_line(line: str, key: bytes) -> str:
    parts, done, at = [], 0, 0
    while match := FOUND.search(line, at):
        # Marks and gaps are named too, so the kind is the group that spans the match.
        kind = next(kind for kind in PATTERNS if match[kind] is not None)
        value = _value(kind, match[0])
        new = value and pseudonym(kind, value, key)
        if new:
            parts += line[done:match.start()], new
            done = at = match.start() + len(value)
        else:
            # Another value may begin inside what only looked like one.
            at = match.start() + 1
    return "".join(parts) + line[done:]


def replace_personal_data(text: str, key: bytes) -> str:
    """``text`` with every personal value replaced by its pseudonym."""
    return "\n".join(_replace_in_line(line, key) if LIKELY_LINE.search(line) else line
                     for line in text.split("\n"))


def session_key(spark: SparkSession) -> bytes:
    """The key in the session's settings; where none is set, a random one for this session."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return blake2b(key.encode(), digest_size=32).digest()


def pseudonymise(docs: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal data in its texts replaced; all else stays as it is.

    Null texts stay null, and values that fail validation stay.
    """

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        return pa.array([text and replace_personal_data(text, key) for text in texts.to_pylist()],
                        pa.string())

    return docs.withColumn(text_column, replaced(F.col(text_column).cast("string")))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` with pseudonyms in place of personal data."""
    return pseudonymise(spark.read.parquet(f"{folder}/documents.parquet"), session_key(spark))
