"""Format-preserving pseudonyms for personal numbers, dates and addresses inside texts.

Every value is permuted, under a secret key, within the values of its own
format: a card number stays a valid card number, a date a real date. The
permutation is a Feistel network over two unequal halves, so different values
never collide and equal values stay equal across documents. All of it is
expressed with Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.llm.scratch import free_name

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: One pattern per kind of value; possessive parts keep the scan linear in the text.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[\p{L}\p{M}\p{N}-]++(?:\.[\p{L}\p{M}\p{N}-]++)++"
ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
ISO_DATE = r"(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])"
DOTTED_DATE = r"(?<![\d.])\d\d\.\d\d\.\d{4}(?!\d)"
SLASHED_DATE = r"(?<![\d/])\d\d/\d\d/\d{4}(?![\d/])"
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
PHONE = (r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
         r"|(?<![\d+])\+\d{1,3}[ .-]\(?\d{1,4}\)?[ .-]\d{3,4}[ .-]\d{4}(?!\d)"
         r"|(?<![\d+])\+\d(?:[ .()-]{0,2}\d){8,14}(?!\d)")
#: Usual ways to write a card number.
_GROUPED = r"(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19})(?!\d)"
#: A last short group may belong to the number or not: the check digit tells. Longer text behind it is never taken along.
CARD = rf"(?<![\d.-])(?:{_GROUPED}(?![ -]\d{{1,4}}(?!\d|[ ./:-]\d))(?!-\d)|\d(?:[ -]?\d){{12,22}}(?![\d-]))"
PATTERN = "|".join([EMAIL, ADDRESS, ISO_DATE, DOTTED_DATE, SLASHED_DATE, SOCIAL, PHONE, CARD])

#: 100 years have this many days, 75 times 487, when they hold 25 leap days.
_CENTURY = (75, 487)
#: Counted from 1930, the first block of 100 years begins before year 1 and the last ends after 9999: what
#: they have inside, as two factors, and the day on which the first begins.
_FIRST, _LAST, _FIRST_DAY = (7, 1511), (23, 1109), -704_552


def _number(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(left: Column, right: Column, size_left: Column, size_right: Column, tweak: Column, key: str) -> Column:
    """Keyed permutation of the pairs with 0 <= left < size_left and 0 <= right < size_right."""
    def turn(state: Column, i: Column) -> Column:
        def shift(other: Column) -> Column:
            return _number(F.sha2(F.concat_ws("|", F.lit(key), tweak, i, other).cast("binary"), 256))
        return F.when(i % 2 == 0, F.struct(
            ((state.left + shift(state.right) % size_left) % size_left).alias("left"), state.right.alias("right"))).otherwise(
            F.struct(state.left.alias("left"), ((state.right + shift(state.left) % size_right) % size_right).alias("right")))
    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), F.lit(width) if isinstance(width, int) else width, F.lit("0"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _written_like(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by ``digits``."""
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.when(
        value.substr(i, F.lit(1)).rlike(r"\d"), digits.substr(F.length(_digits(value.substr(F.lit(1), i))), F.lit(1))
    ).otherwise(value.substr(i, F.lit(1)))), "")


def _check_sum(digits: Column) -> Column:
    """Luhn sum modulo 10 of digits that include the check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.reverse(digits).substr(i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise((digit * 2) % 10 + F.floor(digit / 5).cast("int"))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10


def _card(value: Column, key: str) -> Column:
    """``value`` with a new number in place of the card number in it, if any has a right check digit.

    Numbers in a usual grouping come first, then all digits, then all but the last group.
    """
    def renumber(digits: Column) -> Column:
        # The issuer's first digit stays; the check digit follows from the others.
        body = F.length(digits) - 2
        half = F.floor(body / 2).cast("int")
        moved = permuted(digits.substr(F.lit(2), half), digits.substr(half + 2, body - half), F.pow(F.lit(10), half).cast("long"),
                         F.pow(F.lit(10), body - half).cast("long"), F.concat(F.lit("card"), digits.substr(1, 1)), key)
        def closed(pair: Column) -> Column:
            open_end = F.concat(digits.substr(1, 1), _padded(pair.left, half), _padded(pair.right, body - half), F.lit("0"))
            return _let(open_end, lambda d: F.concat(
                d.substr(F.lit(1), F.length(d) - 1), ((10 - _check_sum(d)) % 10).cast("string")))
        return _let(moved, closed)

    def valid(number: Column) -> Column:
        return _let(_digits(number), lambda d: F.length(d).between(13, 19) & (_check_sum(d) == 0))

    def replaced(number: Column) -> Column:
        at = F.position(number, value)
        return F.concat(value.substr(F.lit(1), at - 1), _written_like(number, _let(_digits(number), renumber)),
                        value.substr(at + F.length(number), F.length(value)))
    numbers = F.concat(F.regexp_extract_all(value, F.lit(rf"(?<!\d)(?=({_GROUPED}))"), F.lit(1)),
                       F.array(value, F.regexp_replace(value, r"[ -]\d+$", "")))
    return _let(F.get(F.filter(numbers, valid), F.lit(0)), lambda n: F.coalesce(replaced(n), value))


def _phone(value: Column, key: str) -> Column:
    def renumber(digits: Column) -> Column:
        # Country and area codes stay. Exchanges from 200 on are permuted among themselves.
        kept = digits.substr(F.lit(1), F.length(digits) - 7)
        exchange = digits.substr(F.length(digits) - 6, F.lit(3)).cast("int")
        low = F.when(exchange < 200, 0).otherwise(200)
        moved = permuted(exchange - low, F.substring(digits, -4, 4), F.when(low == 0, 200).otherwise(800), F.lit(10_000),
                         F.concat(F.lit("phone"), kept, low), key)
        return _let(moved, lambda p: _let(F.concat(kept, _padded(p.left + low, 3), _padded(p.right, 4)),
                                          lambda d: _written_like(value, d)))
    return _let(_digits(value), renumber)


def _social(value: Column, key: str) -> Column:
    moved = permuted(value.substr(5, 2).cast("int") - 1, value.substr(8, 4).cast("int") - 1, F.lit(99), F.lit(9999),
                     F.concat(F.lit("social"), value.substr(1, 3)), key)
    return _let(moved, lambda p: F.concat(value.substr(1, 4), _padded(p.left + 1, 2), F.lit("-"), _padded(p.right + 1, 4)))


def _address(value: Column, key: str) -> Column:
    octet = F.split(value, r"\.")
    moved = permuted(octet[0].cast("int") * 256 + octet[1].cast("int"), octet[2].cast("int") * 256 + octet[3].cast("int"),
                     F.lit(65_536), F.lit(65_536), F.lit("address"), key)
    return _let(moved, lambda p: F.concat_ws(".", F.floor(p.left / 256), p.left % 256, F.floor(p.right / 256), p.right % 256))


def _date(value: Column, layout: str, key: str) -> Column:
    def move(day: Column) -> Column:
        number = F.datediff(day, F.to_date(F.lit("1930-01-01")))
        size = _CENTURY[0] * _CENTURY[1]
        century = F.floor(number / size)
        first, last = century == _FIRST_DAY // size, century == 80
        rows, columns = (F.when(first, _FIRST[i]).when(last, _LAST[i]).otherwise(_CENTURY[i]) for i in range(2))
        begin = F.greatest(century * size, F.lit(_FIRST_DAY))
        moved = permuted(F.floor((number - begin) / columns), (number - begin) % columns, rows, columns,
                         F.concat(F.lit("date"), century), key)
        shifted = _let(moved, lambda p: F.date_add(F.to_date(F.lit("1930-01-01")), (begin + p.left * columns + p.right).cast("int")))
        return F.coalesce(F.date_format(shifted, layout), value)
    return _let(F.try_to_timestamp(value, F.lit(layout)).cast("date"), move)


def _email(value: Column, key: str) -> Column:
    """Mail addresses have no fixed range to permute: a keyed digest takes the place of the name."""
    name = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)).cast("binary"), 256)
    return F.concat(F.lit("u"), F.substring(name, 1, 16), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ``PATTERN``; values that fail their validation stay as they are."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(F.contains(value, F.lit("@")), _email(value, key))
            .when(whole(ADDRESS), _address(value, key))
            .when(whole(ISO_DATE), _date(value, "yyyy-MM-dd", key))
            .when(whole(DOTTED_DATE), _date(value, "dd.MM.yyyy", key))
            .when(whole(SLASHED_DATE), _date(value, "MM/dd/yyyy", key))
            .when(whole(SOCIAL), _social(value, key))
            .when(whole(PHONE), _phone(value, key))
            .otherwise(_card(value, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text", changed: str | None = None) -> DataFrame:
    """Replace personal values in the column ``text`` by their pseudonyms under ``key``.

    Covers mail addresses, IPv4 addresses, dates (ISO, ``dd.MM.yyyy`` and
    ``MM/dd/yyyy``), US social security numbers, phone numbers and card numbers
    with a right check digit. Null texts stay null, and all other columns and
    repeated rows stay as they are. ``changed`` names an optional column for
    the number of values replaced.
    """
    pieces, new = free_name(docs, "_pieces"), free_name(docs, "_new")
    cut = F.when(F.col(text).rlike(r"\d\d|@|\d\.\d"), F.struct(
        F.split(text, PATTERN, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)).alias("found")))
    found = docs.withColumn(pieces, cut).withColumn(
        new, F.transform(F.col(pieces)["found"], lambda value: pseudonym(value, key)))
    joined = F.array_join(F.transform(F.col(pieces)["gaps"], lambda gap, i: F.concat(
        gap, F.coalesce(F.get(new, i), F.lit("")))), "")
    out = found.withColumn(text, F.when(F.size(F.col(pieces)["found"]) > 0, joined).otherwise(F.col(text)))
    if changed:
        pairs = F.arrays_zip(F.col(pieces)["found"].alias("a"), F.col(new).alias("b"))
        count = F.size(F.filter(pairs, lambda p: p.a != p.b))
        out = out.withColumn(changed, F.greatest(F.coalesce(count, F.lit(0)), F.lit(0)).cast("long"))
    return out.drop(pieces, new)
