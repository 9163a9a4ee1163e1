"""Format-preserving pseudonyms for personal data, in built-in functions only.

A value that passes its format's validation is mapped by a keyed Feistel permutation to another valid value
of that format: a card number keeps a right check digit, and a date stays a date. Equal values get equal
pseudonyms in every document, however they are punctuated, and no table of values is kept or shuffled.

As with any permutation, a pseudonym may be somebody else's real value. The key is a literal of the query
plan, so event logs must be guarded like the key.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    conv,
    date_add,
    datediff,
    element_at,
    floor,
    forall,
    format_string,
    inline,
    length,
    lit,
    lpad,
    pmod,
    position,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    year,
    zip_with,
)

from flowloom.llm.feistel import Feistel, let

MONTHS = "January February March April May June July August September October November December".split()

# The 73,049 days of the years 1900 to 2099, as a number of two digits with these radices.
MIN_DATE = date(1900, 1, 1)
DAY_RADICES = (17, 4297)

# A character is replaced by one of the same alphabet. Those for secrets keep hexadecimal and Base32 intact.
NAME_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
SECRET_ALPHABETS = (
    "0189",
    "234567",
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    string.ascii_uppercase,
)


@dataclass(frozen=True)
class PiiFormat:
    """Values that match ``pattern``. The parts of one that match ``symbol`` change, and the rest stays.

    ``replace`` maps these symbols to new ones, or to null if they are not a valid value.
    """

    kind: str
    pattern: str
    symbol: str
    replace: Callable[[Column, Feistel], Column]

    def outcome(self, value: Column, cipher: Feistel) -> Column:
        """The new ``value`` and its ``kind``; an invalid one stays and has no kind. Null for another format."""

        def described(new: Column) -> Column:
            return struct(
                coalesce(new, value).alias("value"),
                when(new.isNotNull(), self.kind).alias("kind"),
            )

        symbols = let(
            _matches(value, self.symbol), lambda found: self.replace(found, cipher)
        )
        pseudonym = _interleave(split(value, self.symbol), symbols)
        return when(value.rlike(f"^(?:{self.pattern})$"), let(pseudonym, described))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in ``text``. Rows are independent, and all other columns stay as they are.

    A text without a valid value, a null or empty one included, is returned unchanged. Texts of any
    length are searched whole, repeated rows get the same result, and an empty table stays empty.
    """
    return docs.withColumn("text", _replace_pii(col("text"), Feistel(key))["text"])


def reidentify(docs: DataFrame, key: str) -> DataFrame:
    """Undo `pseudonymize`. Only the leading zeros of a day or month may come back differently."""
    return docs.withColumn(
        "text", _replace_pii(col("text"), Feistel(key, inverse=True))["text"]
    )


def build_pseudonym_report(docs: DataFrame, key: str) -> DataFrame:
    """For each input row: ``doc_id``, the new ``text``, the ``kinds`` of the replaced values and ``n_replaced``."""
    rewritten = docs.select(
        "doc_id", inline(array(_replace_pii(col("text"), Feistel(key))))
    )
    return rewritten.withColumn("n_replaced", size("kinds").cast("long"))


def _replace_pii(text: Column, cipher: Feistel) -> Column:
    """A struct of the new ``text`` and the ``kinds`` of the values replaced in it, in their order."""
    if not cipher.key:
        raise ValueError("Pseudonyms need a key")
    pattern = rf"(?<![A-Za-z0-9])(?:{'|'.join(form.pattern for form in FORMATS)})(?:(?![A-Za-z0-9])|(?=T\d\d:))"

    def replace(value: Column) -> Column:
        return coalesce(*(form.outcome(value, cipher) for form in FORMATS))

    def assemble(found: Column) -> Column:
        new = when(
            size(found) > 0, _interleave(split(text, pattern), found["value"])
        ).otherwise(text)
        return struct(new.alias("text"), array_compact(found["kind"]).alias("kinds"))

    # Every format needs one of these characters, and looking for them is far quicker than the full pattern.
    searched = when(text.rlike("[0-9@=:]|A[KS]IA"), text).otherwise("")
    return let(transform(_matches(searched, pattern), replace), assemble)


def _matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _interleave(gaps: Column, values: Column) -> Column:
    """Put ``values`` between ``gaps``, which has one element more. Null values give null."""
    return array_join(
        zip_with(gaps, values, lambda gap, value: concat_ws("", gap, value)), ""
    )


def _alphabet_of(symbol: Column, alphabets: tuple[str, ...]) -> Column:
    return coalesce(
        *(when(contains(lit(alphabet), symbol), alphabet) for alphabet in alphabets)
    )


def _permute_within_alphabets(
    symbols: Column, alphabets: Column, cipher: Feistel, domain: str
) -> Column:
    """Permute characters so that each stays in its own alphabet."""

    def permute(own: Column) -> Column:
        digits = zip_with(
            symbols, own, lambda symbol, alphabet: position(symbol, alphabet) - 1
        )
        moved = let(
            transform(own, length), lambda sizes: cipher.permute(digits, sizes, domain)
        )
        return zip_with(
            moved,
            own,
            lambda digit, alphabet: substr(alphabet, digit.cast("int") + 1, lit(1)),
        )

    return let(alphabets, permute)


def _characters(
    alphabets: tuple[str, ...], domain: str, symbols: Column, cipher: Feistel
) -> Column:
    return _permute_within_alphabets(
        symbols,
        transform(symbols, lambda symbol: _alphabet_of(symbol, alphabets)),
        cipher,
        domain,
    )


def _permute_phone(digits: Column, cipher: Feistel) -> Column:
    """An area code or exchange that does not start with 0 or 1 will not do so afterwards."""

    def alphabet(digit: Column, place: Column) -> Column:
        return when(
            place.isin(0, 3), _alphabet_of(digit, ("01", "23456789"))
        ).otherwise(string.digits)

    return when(
        size(digits) >= 7,
        _permute_within_alphabets(digits, transform(digits, alphabet), cipher, "phone"),
    )


def _luhn_check_digit(digits: Column) -> Column:
    def weigh(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(reverse(digits), weigh), lit(0), lambda so_far, term: so_far + term
    )
    return pmod(-total, lit(10)).cast("string")


def _permute_card(digits: Column, cipher: Feistel) -> Column:
    """The first digit, which names the network, stays, and the last is computed anew."""
    middle = _characters(
        NAME_ALPHABETS, "card", F.slice(digits, 2, size(digits) - 2), cipher
    )
    new = let(
        concat(F.slice(digits, 1, 1), middle),
        lambda body: array_append(body, _luhn_check_digit(body)),
    )
    return when(
        _luhn_check_digit(F.slice(digits, 1, size(digits) - 1))
        == element_at(digits, -1),
        new,
    )


def _permute_iban(symbols: Column, cipher: Feistel) -> Column:
    """The country stays, and the two check digits (ISO 7064, modulo 97) are computed anew."""
    country = F.slice(symbols, 1, 2)
    account = F.slice(symbols, 5, size(symbols) - 4)

    def absorb(rest: Column, symbol: Column) -> Column:
        return concat(rest.cast("string"), conv(symbol, 36, 10)).cast("int") % 97

    def complete(number: Column) -> Column:
        check = 98 - aggregate(concat(number, country), lit(0), absorb) * 100 % 97
        return concat(
            country, _matches(lpad(check.cast("string"), 2, "0"), "."), number
        )

    return when(
        complete(account) == symbols,
        let(_characters(NAME_ALPHABETS, "iban", account, cipher), complete),
    )


def _permute_ipv4(octets: Column, cipher: Feistel) -> Column:
    valid = forall(
        octets, lambda octet: (octet.cast("int") < 256) & ~octet.rlike("^0.")
    )
    return when(
        valid, cipher.permute(octets, lit([256] * 4), "ipv4").cast("array<string>")
    )


def _permute_ssn(parts: Column, cipher: Feistel) -> Column:
    """No part of a US social security number is zero, and its area is below 900 and not 666."""
    area, group, serial = (parts[place].cast("int") for place in range(3))
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def written(new: Column) -> Column:
        new_area = new[0] + 1 + (new[0] + 1 >= 666).cast("int")
        return split(
            format_string("%03d %02d %04d", new_area, new[1] + 1, new[2] + 1), " "
        )

    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(valid, let(cipher.permute(ranks, lit([898, 99, 9999]), "ssn"), written))


def _permute_date(layout: str, parts: Column, cipher: Feistel) -> Column:
    """``layout`` orders the year ``y``, the day ``d``, and the month as a number ``m`` or a name ``M``."""
    part = {letter: parts[place] for place, letter in enumerate(layout)}
    month = part["m"] if "m" in part else array_position(lit(MONTHS), part["M"])
    day = datediff(
        concat_ws("-", part["y"], month, part["d"]).try_cast("date"), lit(MIN_DATE)
    )
    halves = array(floor(day / DAY_RADICES[1]), day % DAY_RADICES[1])
    moved = cipher.permute(halves, lit(list(DAY_RADICES)), "date")

    def written(digits: Column) -> Column:
        new = date_add(
            lit(MIN_DATE), (digits[0] * DAY_RADICES[1] + digits[1]).cast("int")
        )
        padded = (
            part["d"].startswith("0")
            if "M" in part
            else forall(parts, lambda old: length(old) > 1)
        )
        numbers = {"y": year(new), "m": F.month(new), "d": F.day(new)}
        texts = {
            letter: concat_ws("", when(padded & (n < 10), "0"), n)
            for letter, n in numbers.items()
        }
        texts["M"] = element_at(lit(MONTHS), F.month(new))
        return array(*(texts[letter] for letter in layout))

    return when(day.isNotNull(), let(moved, written))


_YEAR = r"(?:19|20)\d\d"
_MONTH = f"(?:{'|'.join(MONTHS)})"
_permute_secret = partial(_characters, SECRET_ALPHABETS, "secret")

# Where two formats match at the same place, the earlier one wins.
FORMATS = (
    PiiFormat(
        "email",
        r"\w[\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        r"[A-Za-z0-9](?=.*\.)",
        partial(_characters, NAME_ALPHABETS, "email"),
    ),
    PiiFormat("secret", r"A[KS]IA[A-Z0-9]{16}", r"(?<=.{4}).", _permute_secret),
    PiiFormat(
        "secret",
        r"(?i:password|passwd|secret|token|api[_-]?key)(?: ?= ?[\"']?|[\"']?: ?[\"'])[\w+/-]{8,}+",
        r"[A-Za-z0-9](?=[\w+/-]*+$)",
        _permute_secret,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?",
        r"\w",
        _permute_iban,
    ),
    PiiFormat(
        "ipv4", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", r"\d+", _permute_ipv4
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        r"\d",
        _permute_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", r"\d+", _permute_ssn),
    PiiFormat("date", rf"{_YEAR}-\d\d-\d\d", r"\d+", partial(_permute_date, "ymd")),
    PiiFormat("date", rf"\d\d?\.\d\d?\.{_YEAR}", r"\d+", partial(_permute_date, "dmy")),
    PiiFormat("date", rf"\d\d?/\d\d?/{_YEAR}", r"\d+", partial(_permute_date, "mdy")),
    PiiFormat(
        "date", rf"\d\d? {_MONTH} {_YEAR}", r"\w+", partial(_permute_date, "dMy")
    ),
    PiiFormat(
        "date", rf"{_MONTH} \d\d?, {_YEAR}", r"\w+", partial(_permute_date, "Mdy")
    ),
    PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ -]\d{1,8}){2,5}|\+\d{11,15}",
        r"(?!(?<=\+\d{0,2})\d{1,3}\D)\d(?=(?:\D*\d){0,9}$)",
        _permute_phone,
    ),
)
