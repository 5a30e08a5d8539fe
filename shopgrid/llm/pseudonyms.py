"""Personal data replaced by keyed pseudonyms of the same format.

Card, account, social security and phone numbers, IP addresses and dates that pass validation are
permuted within their format by a Feistel network: a valid card stays a valid card, a date a date. The
permutation depends on a secret key and the value alone, so equal values stay linked across
documents and different values stay different. E-mail addresses get a keyed digest as their name.
Look-alikes that fail validation stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.llm.text import documents, let

EMAIL = r"(?<![\w.+-])[\w.+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
IP = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)"
DATE = r"(?<![\w-])(?<!\d[./])(?:\d{4}(?:-\d{2}-|/\d{2}/|\.\d{2}\.)\d{2}|\d{1,2}(?:-\d{1,2}-|/\d{1,2}/|\.\d{1,2}\.)\d{4})(?![\w-]|[./]\d)"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
# Length of an account number (IBAN) by country.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "PT|ST",
    26: "IS|TR", 27: "FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU", 31: "MT|SC", 32: "LC",
}
IBAN = (
    r"(?<!\w)(?=[A-Z]{2}\d{2})(?:"
    + "|".join(rf"(?:{countries})\d{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items())
    + r")(?!\w)"
)
PHONE = "|".join((
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){1,4}(?!\w)",
    r"(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)",
    r"(?<![\w.-])(?:1[ .-])?(?:\d{3}-\d{3}-|\d{3}\.\d{3}\.|[2-9]\d{2} [2-9]\d{2} )\d{4}(?![\w-])",
    # With a leading 0: in pairs, or an area code and at least nine digits in all; not a card in fours.
    r"(?<![\w.-])0\d(?:[ .-]\d{2}){4}(?![\w-])",
    r"(?<![\w.-])(?!\d{4}(?:[ -]\d{4}){3})(?=\(?0(?:[ /)-]{0,2}\d){8})(?:0\d{1,4}[ /-]|\(0\d{1,4}\) ?)\d{3,8}+(?:[ -]\d{2,5}){0,2}+(?!\w)",
))
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
PERSONAL = "|".join((EMAIL, IP, DATE, SOCIAL, IBAN, PHONE, CARD))

ROUNDS = 8
FIRST_DAY = "1800-01-01"
DAYS = (627, 233)  # their product is the 146,097 days of the calendar's 400-year cycle


def feistel(high: Column, low: Column, sizes: tuple[Column | int, Column | int], key: str, kind: str) -> Column:
    """Permute the pairs (high, low) with ``high < sizes[0]`` and ``low < sizes[1]``.

    Each round adds a keyed digest of one part to the other, which can be undone, so the whole is
    one to one. Returns a struct (high, low).
    """

    def one_round(pair: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number, pair["n"], pair["m"], pair["low"]), 256)
        added = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(
            pair["low"].alias("high"),
            F.pmod(pair["high"] + F.pmod(added, pair["n"]), pair["n"]).alias("low"),
            pair["m"].alias("n"),
            pair["n"].alias("m"),
        )

    as_long = lambda x: (F.lit(x) if isinstance(x, int) else x).cast("long")
    start = F.struct(
        high.cast("long").alias("high"), low.cast("long").alias("low"), as_long(sizes[0]).alias("n"), as_long(sizes[1]).alias("m")
    )
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, one_round)


def _power(n: Column) -> Column:
    return F.element_at(F.array(*[F.lit(10**i) for i in range(19)]), n + 1)


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    mixed = feistel(
        F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), (_power(half), _power(rest)), key, kind
    )
    return let(mixed, lambda x: F.concat(F.lpad(x["high"].cast("string"), half, "0"), F.lpad(x["low"].cast("string"), rest, "0")))


def _luhn_sum(digits: Column) -> Column:
    """The Luhn checksum of a number; 0 modulo 10 if it is valid."""
    return F.aggregate(
        F.transform(
            F.split(F.reverse(digits), ""),
            lambda d, i: let(d.cast("int") * (i % 2 + 1), lambda x: F.when(x > 9, x - 9).otherwise(x)),
        ),
        F.lit(0),
        lambda total, d: total + d,
    )


def _in_format(like: Column, digits: Column) -> Column:
    """``like`` with its digits replaced in order, separators kept."""
    filled = F.aggregate(
        F.split(like, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda done, c: F.when(
            c.rlike("[0-9]"),
            F.struct(F.concat(done["text"], F.substring(digits, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next"))),
    )
    return filled["text"]


def _card(value: Column, key: str) -> Column:
    def replaced(digits: Column) -> Column:
        body = _permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        whole = let(body, lambda b: F.concat(b, F.pmod(-_luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(_luhn_sum(digits) % 10 == 0, _in_format(value, whole)).otherwise(value)

    return let(F.regexp_replace(value, "[^0-9]", ""), replaced)


def _phone(value: Column, key: str) -> Column:
    """The country code stays, or the first digit of a national number; the digits after it are permuted."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])|^\(?0|^\d", 0)
    return let(
        code,
        lambda c: let(
            F.substring(value, F.length(c) + 1, F.length(value)),
            lambda rest: F.concat(c, _in_format(rest, _permute_digits(F.regexp_replace(rest, "[^0-9]", ""), key, "phone"))),
        ),
    )


def _ip(value: Column, key: str) -> Column:
    def replaced(o: Column) -> Column:
        mixed = feistel(o[0] * 256 + o[1], o[2] * 256 + o[3], (65536, 65536), key, "ip")
        parts = lambda x: F.concat_ws(
            ".", F.floor(x["high"] / 256), x["high"] % 256, F.floor(x["low"] / 256), x["low"] % 256
        )
        return F.when(F.array_max(o) < 256, let(mixed, parts)).otherwise(value)

    return let(F.split(value, r"\.").cast("array<int>"), replaced)


def _date(value: Column, key: str) -> Column:
    """Another date in the same order and with the same separators.

    Month and day come in the order usual for the separator, unless only the other order gives a
    date. Dates of the other order stay among themselves, so different dates stay different.
    """
    first_day = F.lit(FIRST_DAY).cast("date")

    def permuted(day: Column) -> Column:
        mixed = feistel(F.floor(day / DAYS[1]), day % DAYS[1], DAYS, key, "date")
        return let(mixed, lambda x: (x["high"] * DAYS[1] + x["low"]).cast("int"))

    def replaced(read: Column) -> Column:
        def written(moved: Column) -> Column:
            short = F.length(value) < 10
            month = F.when(short, F.month(moved).cast("string")).otherwise(F.date_format(moved, "MM"))
            day = F.when(short, F.day(moved).cast("string")).otherwise(F.date_format(moved, "dd"))
            year = F.date_format(moved, "yyyy")
            return (
                F.when(read["year_first"], F.concat(year, read["mark"], month, read["mark"], day))
                .when(read["month_first"], F.concat(month, read["mark"], day, read["mark"], year))
                .otherwise(F.concat(day, read["mark"], month, read["mark"], year))
            )

        # Two in five dates have a day up to 12, so 40 more steps always leave them.
        unusual = lambda day: read["unusual"] & (F.day(F.date_add(first_day, day)) <= 12)
        moved = F.aggregate(
            F.sequence(F.lit(1), F.lit(40)), permuted(read["day"]), lambda day, _: F.when(unusual(day), permuted(day)).otherwise(day)
        )
        return F.when(read["day"].between(0, DAYS[0] * DAYS[1] - 1), let(F.date_add(first_day, moved), written)).otherwise(value)

    def parsed(parts: Column) -> Column:
        mark = F.regexp_extract(value, "[./-]", 0)
        year_first = F.length(parts[0]) == 4
        usual = mark == "/"
        unusual = ~year_first & (F.when(usual, parts[0]).otherwise(parts[1]).cast("int") > 12)
        month_first = usual != unusual
        two = lambda part: F.lpad(part, 2, "0")
        text = (
            F.when(year_first, F.concat_ws("-", parts))
            .when(month_first, F.concat_ws("-", parts[2], two(parts[0]), two(parts[1])))
            .otherwise(F.concat_ws("-", parts[2], two(parts[1]), two(parts[0])))
        )
        return F.struct(
            mark.alias("mark"), year_first.alias("year_first"), month_first.alias("month_first"), unusual.alias("unusual"),
            F.datediff(F.try_to_date(text, "yyyy-MM-dd"), first_day).alias("day"),
        )

    return let(let(F.split(value, "[./-]"), parsed), replaced)


def _social(value: Column, key: str) -> Column:
    """Areas are 001 to 899 without 666; no part is all zeros."""

    def replaced(part: Column) -> Column:
        area = part[0] - F.when(part[0] > 666, 2).otherwise(1)
        mixed = feistel(area, (part[1] - 1) * 9999 + part[2] - 1, (898, 99 * 9999), key, "social")
        written = lambda x: F.concat_ws(
            "-",
            F.lpad((x["high"] + F.when(x["high"] >= 665, 2).otherwise(1)).cast("string"), 3, "0"),
            F.lpad((F.floor(x["low"] / 9999) + 1).cast("string"), 2, "0"),
            F.lpad((x["low"] % 9999 + 1).cast("string"), 4, "0"),
        )
        valid = part[0].between(1, 899) & (part[0] != 666) & (part[1] > 0) & (part[2] > 0)
        return F.when(valid, let(mixed, written)).otherwise(value)

    return let(F.split(value, "-").cast("array<int>"), replaced)


def _iban_check(country: Column, account: Column) -> Column:
    """The two check digits of an account number without spaces."""
    rest = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""),
        F.lit(0),
        lambda rest, c: F.when(c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    )
    return F.lpad((98 - rest).cast("string"), 2, "0")


def _iban(value: Column, key: str) -> Column:
    """Country and letters stay; the account's digits are permuted and the check digits follow."""
    country, account = F.substring(value, 1, 2), F.substring(value, F.lit(5), F.length(value))
    check = lambda of: _iban_check(country, F.replace(of, F.lit(" "), F.lit("")))
    other = _in_format(account, _permute_digits(F.regexp_replace(account, "[^0-9]", ""), key, "iban"))
    return F.when(check(account) == F.substring(value, 3, 2), let(other, lambda new: F.concat(country, check(new), new))).otherwise(value)


def _email(value: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256), 1, 16), F.lit("@mail.invalid"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``; the value itself if it fails validation."""
    return (
        F.when(F.contains(value, F.lit("@")), _email(value, key))
        .when(value.rlike(f"^(?:{IP})$"), _ip(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .when(value.rlike(f"^(?:{SOCIAL})$"), _social(value, key))
        .when(value.rlike("^[A-Z]"), _iban(value, key))
        .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, key))
        .otherwise(_card(value, key))
    )


def hide_personal_data(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and optionally their number in ``count``.

    Null and empty texts stay as they are, and so does every character outside a replaced value.
    Rows are independent of one another.
    """

    def rebuilt(found: Column) -> Column:
        put = let(
            F.transform(found, lambda v: pseudonym(v, key)),
            lambda new: F.struct(
                F.array_join(
                    F.zip_with(F.split(F.col(text), PERSONAL), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""
                ).alias("text"),
                F.aggregate(F.zip_with(found, new, lambda a, b: (a != b).cast("int")), F.lit(0), lambda n, x: n + x).alias("n"),
            ),
        )
        return F.when(F.size(found) > 0, put).otherwise(F.struct(F.col(text).alias("text"), F.lit(0).alias("n")))

    hidden = docs.withColumn("_hidden", let(F.regexp_extract_all(text, F.lit(PERSONAL), 0), rebuilt))
    columns = [F.col("_hidden.text").alias(c) if c == text else F.col(c) for c in docs.columns]
    return hidden.select(*columns, *([F.coalesce("_hidden.n", F.lit(0)).alias(count)] if count else []))


def document_pseudonyms(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced. Real corpora need a secret ``key``."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return hide_personal_data(docs, key, count="n_replaced")
