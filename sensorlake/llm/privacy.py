"""Pseudonyms for personal data that keep its format.

Card, phone, social security and bank account numbers, network addresses and dates of birth are checked for validity and
then moved to another valid value of the same format by a keyed permutation, a Feistel network
over the value's two halves.  A permutation never maps two values to one, and the key is the same
for all documents, so equal values stay linked and different ones stay apart.  E-mail names and
secrets, which have no number format, are replaced by a keyed hash: of 16 digits for names, so that
short names stay apart too, and of the same length for secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import text_or_empty

ROUNDS = 8

# Each pattern begins with a cheap test, as most places in a text start none of them.
EMAIL = r"(?:(?<![\p{L}\p{N}._%+-])|\G)[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}"

#: Country codes, and how many digits may follow those with a length of their own.
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
NATIONAL_DIGITS = {"1": "10", "7": "10", "31": "9", "32": "8,9", "33": "9", "34": "9", "39": "6,11", "41": "9", "43": "7,13", "44": "9,10", "49": "6,11"}
#: Ten digits in groups of 3, 3 and 4 after any country code.
PHONE_334 = r"\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
_DIGIT = r"(?:[ ./()-]{0,2}\d)"
_LENGTHS = "|".join([*(rf"{code}(?: ?\(0\))?{_DIGIT}{{{n}}}" for code, n in NATIONAL_DIGITS.items()), rf"(?!(?:{'|'.join(NATIONAL_DIGITS)})){COUNTRY}(?: ?\(0\))?{_DIGIT}{{7,12}}"])
INTERNATIONAL = rf"(?:\+|(?<![\p{{L}}\d.,-])00 ?)(?:{_LENGTHS})(?![\p{{L}}\d])"
#: North American numbers, numbers with a leading 0 that are no dates, and any number after a word for telephone.
#: Bare runs of digits count only after such a word, as any number may look like them.
NATIONAL = "|".join((
    r"(?<![\p{L}\d.,+-])(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?![\p{L}\d]|[.-]\d)",
    r"(?<![\p{L}\d.,:/+-]|\d[ .-])0[1-9](?:[ .-]\d\d){4}(?![\p{L}\d]|[ .-]\d)",
    r"(?<![\p{L}\d.,:/+-]|\d[ .-])(?=(?:\D{0,3}\d){9,12}(?!\d))\(?0[1-9]\d{1,3}\)?(?: ?/ ?| - |[ -])\d{3,8}(?:[ -]\d{2,5}){0,3}(?![\p{L}\d]|[ .-]\d)",
    rf"(?<=(?i:phone|mobile|telefon|tel|tél|téléphone|teléfono|móvil|handy)[.:]?\s{{0,3}})\(?\d{_DIGIT}{{6,11}}(?![\p{{L}}\d])"))
PHONE = rf"(?=[+(\d])(?:{PHONE_334}|{INTERNATIONAL}|{NATIONAL})"
#: The part of a number that stays: its country code, or the leading 0 or 1 of a national number.
PHONE_HEAD = rf"^(?:(?:\+|00 ?){COUNTRY}(?: ?\(0\))?|\(?0|1[ .-])"

CARD = r"(?<![\p{L}\d])\d(?:[ -]?\d){12,18}(?![\p{L}\d])"
#: US social security, bank account and IPv6 numbers.
SOCIAL = r"(?<![\p{L}\d.-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\p{L}\d]|-\d)"
IBAN = r"(?<![\p{L}\d])[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])"
_HEX = "[0-9A-Fa-f]{1,4}"
IPV6 = rf"(?<![\p{{L}}\d:.])(?={_HEX}:)(?=[0-9A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\p{{L}}\d:])"

#: Four numbers that are not a version.
ADDRESS = r"(?<!(?i:version|release|firmware|build|ver|v)[ .:]{0,2})(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
#: A value assigned to a name such as token, password or api_key, and cloud access keys, known by their first letters.
SECRET = (r"""(?<=[\s=:"'])(?<=(?i:token|secret|passwd|password|api[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?)[^\s"'<>&,;]{7,}[^\s"'<>&,;.:!?)\]}]"""
          r"|(?<![\p{L}\d])A[KS]IA[A-Z\d]{16}(?![\p{L}\d])")
#: Month names in English, French, German and Spanish, and short English ones.
MONTHS = (
    "january february march april may june july august september october november december "
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre "
    "januar februar märz april mai juni juli august september oktober november dezember "
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre "
    "jan feb mar apr may jun jul aug sep oct nov dec").split()
_MONTH = f"(?iu:{'|'.join(sorted(set(MONTHS), key=len, reverse=True))})"
#: A date after a word for birth: ISO, numbers with the year last, or with the month's name.
BIRTH = (rf"(?=\d|(?<!\p{{L}}){_MONTH})" r"(?<=(?iu:born|birth|dob|geboren|geburtsdatum|naissance|née?|nacimiento|nacid[oa])[^\d\n]{0,12})(?:(?:19|20)\d\d-\d\d-\d\d"
         r"|\d\d?[./-] ?\d\d?[./-] ?(?:(?:19|20)\d\d|\d\d)"
         rf"|\d\d?(?:st|nd|rd|th|er|\.)? (?:de |of )?{_MONTH}\.?,? (?:de |del )?(?:19|20)\d\d"
         rf"|{_MONTH}\.? \d\d?(?:st|nd|rd|th)?,? (?:19|20)\d\d)(?!\d)")
#: What a match is follows from its context, so these kinds have groups.
PRIVATE = f"{EMAIL}|({SECRET})|({BIRTH})|{SOCIAL}|{IBAN}|{IPV6}|({PHONE})|{ADDRESS}|{CARD}"

#: Days from 1900-01-01 to 2099-12-31, as a product for the two halves of a date.
DAY_HALVES = (319, 229)
#: The same from 1930-01-01 to 2029-12-31, for years of two digits.
SHORT_DAY_HALVES = (75, 487)


def _keyed(key: str, *parts: Column) -> Column:
    """A pseudorandom number below 2^60."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 15), 16, 10).cast("long")


def permuted(high: Column, low: Column, high_size: Column, low_size: Column, key: str) -> Column:
    """Struct (a, b) of the permuted halves; each half stays below its size."""
    state = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"), high_size.cast("long").alias("m"), low_size.cast("long").alias("n"))
    step = lambda s, r: F.struct(s["b"].alias("a"), F.pmod(s["a"] + _keyed(key, r, s["b"]), s["m"]).alias("b"), s["n"].alias("m"), s["m"].alias("n"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state, step)


def permuted_digits(digits: Column, key: str) -> Column:
    """Another digit string of the same length, for 2 to 36 digits."""
    half = F.length(digits) - F.floor(F.length(digits) / 2)
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), (n + 1).cast("int"), F.lit("0"))
    moved = permuted(F.left(digits, half), F.right(digits, rest), size(half), size(rest), key)
    return F.transform(F.array(moved), lambda s: F.concat(F.lpad(s["a"].cast("string"), half.cast("int"), F.lit("0")), F.lpad(s["b"].cast("string"), rest.cast("int"), F.lit("0"))))[0]


def permuted_within(digits: Column, valid: Column, key: str) -> Column:
    """Another digit string that matches the pattern ``valid``, as ``digits`` does.

    Moving on until a valid one is reached is a permutation of the valid ones.  More than half of all
    strings are valid for every format here, so 60 steps always do.
    """
    again = lambda moved, _: F.when(F.rlike(moved, valid), moved).otherwise(permuted_digits(moved, key))
    return F.aggregate(F.sequence(F.lit(1), F.lit(60)), permuted_digits(digits, key), again)


def luhn_sum(digits: Column) -> Column:
    """The card checksum: every second digit from the right counts twice, digit sums added up."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, value: total + F.coalesce(value, F.lit(0)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _fill(form: Column, digits: Column) -> Column:
    """The form with its digits exchanged for the given ones, in order."""
    place = lambda i: F.length(_digits(F.substring(form, F.lit(1), i + 1)))
    return F.array_join(F.transform(F.split(form, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")


def _card(value: Column, key: str) -> Column:
    body = permuted_digits(F.left(_digits(value), F.length(_digits(value)) - 1), key + "card")
    checked = F.transform(F.array(body), lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))[0]
    return F.when(luhn_sum(_digits(value)) % 10 == 0, _fill(value, checked)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The country code or leading 0 stays; the digits after it move."""
    digits = _digits(value)
    head = F.when(value.rlike(f"^(?:{PHONE_334})$"), F.length(digits) - 10).otherwise(F.length(_digits(F.regexp_extract(value, PHONE_HEAD, 0))))
    own = F.right(digits, F.length(digits) - head)
    # North American area codes and exchanges begin with 2 to 9; elsewhere a number that has no leading 0 gets none.
    american = value.rlike(r"^(?:\+?1[ .-]?)?\(?[2-9]\d\d\)?[ .-]?[2-9]\d\d[ .-]?\d{4}$")
    valid = F.when(american, r"^[2-9]\d\d[2-9]").when(own.startswith("0"), "").otherwise("^[1-9]")
    return _fill(value, F.concat(F.left(digits, head), permuted_within(own, valid, key + "phone")))


def _social(value: Column, key: str) -> Column:
    valid = r"^(?!000|666|9)\d{3}(?!00)\d\d(?!0000)"
    return _fill(value, permuted_within(_digits(value), F.lit(valid), key + "social"))


def iban_remainder(account: Column) -> Column:
    """The account with its first four characters last, letters as 10 to 35, modulo 97: 1 if it is valid."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.left(account, F.lit(4)))
    values = F.transform(F.split(moved, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda rest, v: F.when(v > 9, rest * 100 + v).otherwise(rest * 10 + F.coalesce(v, F.lit(0))) % 97)


def _iban(value: Column, key: str) -> Column:
    """Country and letters stay, the account's digits move and the check digits follow."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    digits = _digits(F.substring(plain, F.lit(5), F.length(plain)))
    moved = F.transform(F.array(permuted_digits(digits, key + "iban")), lambda d: F.struct(d.alias("d"), _fill(plain, F.concat(F.lit("00"), d)).alias("account")))[0]
    checked = F.transform(F.array(moved), lambda m: F.concat(F.lpad((98 - iban_remainder(m["account"])).cast("string"), 2, "0"), m["d"]))[0]
    return F.when((iban_remainder(plain) == 1) & (F.length(digits) > 1), _fill(value, checked)).otherwise(value)


def _ipv6(value: Column, key: str) -> Column:
    """The hexadecimal digits move, the last 30 at most; the groups keep their lengths."""
    digits = F.lower(F.replace(value, F.lit(":"), F.lit("")))
    stays = F.greatest(F.length(digits) - 30, F.lit(0))
    half = F.floor((F.length(digits) - stays + 1) / 2).cast("int")
    rest = (F.length(digits) - stays - half).cast("int")
    as_number = lambda part: F.coalesce(F.conv(part, 16, 10).cast("long"), F.lit(0))
    size = lambda n: F.pow(F.lit(16.0), n).cast("long")
    moved = permuted(as_number(F.substring(digits, stays + 1, half)), as_number(F.right(digits, rest)), size(half), size(rest), key + "ipv6")
    hexadecimal = lambda part, n: F.when(n > 0, F.lpad(F.lower(F.hex(part)), n, F.lit("0"))).otherwise("")
    new = F.transform(F.array(moved), lambda s: F.concat(F.left(digits, stays), hexadecimal(s["a"], half), hexadecimal(s["b"], rest)))[0]
    place = lambda i: F.length(F.replace(F.substring(value, F.lit(1), i + 1), F.lit(":"), F.lit("")))
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c == ":", c).otherwise(F.substring(new, place(i), F.lit(1)))), "")


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("int"))
    moved = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key + "address")
    dotted = F.transform(F.array(moved), lambda s: F.concat_ws(".", F.floor(s["a"] / 256), s["a"] % 256, F.floor(s["b"] / 256), s["b"] % 256))[0]
    return F.when(F.array_max(parts) < 256, dotted).otherwise(value)


def _moved_day(date: Column, first: str, halves: tuple[int, int], key: str) -> Column:
    start, (m, n) = F.lit(first).cast("date"), halves
    day = F.datediff(date, start)
    moved = permuted(F.floor(day / n), day % n, F.lit(m), F.lit(n), key + "birth")
    return F.transform(F.array(moved), lambda s: F.date_add(start, (s["a"] * n + s["b"]).cast("int")))[0]


def _birth(value: Column, key: str) -> Column:
    """Another date in the same form.  Of two numbers the day is first, unless the second cannot be a month."""
    numbers, between = F.regexp_extract_all(value, F.lit(r"\d+"), F.lit(0)), F.split(value, r"\d+", -1)
    name = F.regexp_extract(value, r"\p{L}{3,}", 0)
    months = F.array(*map(F.lit, MONTHS))
    known = F.array_position(months, F.lower(name)).cast("int") - 1
    iso, named = value.rlike(r"^\d{4}"), name != ""
    number = lambda i: F.get(numbers, F.lit(i)).cast("int")
    month_first = ~named & (number(1) > 12)
    last = F.element_at(numbers, -1)
    short = ~iso & (F.length(last) == 2)
    year = F.when(short, F.concat(F.when(last.cast("int") < 30, "20").otherwise("19"), last)).otherwise(last)
    month = F.when(named, known % 12 + 1).when(month_first, number(0)).otherwise(number(1))
    day = F.when(month_first, number(1)).otherwise(number(0))
    date = F.try_to_date(F.when(iso, value).otherwise(F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day.cast("string"), 2, "0"))))
    new = F.when(short, _moved_day(date, "1930-01-01", SHORT_DAY_HALVES, key)).otherwise(_moved_day(date, "1900-01-01", DAY_HALVES, key))

    def rewritten(to: Column) -> Column:
        padded = lambda part, i: F.lpad(part.cast("string"), F.greatest(F.length(F.get(numbers, F.lit(i))), F.length(part.cast("string"))), F.lit("0"))
        new_year = F.right(F.year(to).cast("string"), F.length(last))
        new_name = F.get(months, F.floor(known / 12).cast("int") * 12 + F.month(to) - 1)
        new_name = F.when(F.lower(name) == name, new_name).otherwise(F.initcap(new_name))
        by_name = F.concat(F.replace(between[0], name, new_name), padded(F.day(to), 0), F.replace(F.get(between, F.lit(1)), name, new_name), new_year)
        first, second = F.when(month_first, F.month(to)).otherwise(F.day(to)), F.when(month_first, F.day(to)).otherwise(F.month(to))
        by_number = F.concat(padded(first, 0), F.get(between, F.lit(1)), padded(second, 1), F.get(between, F.lit(2)), new_year)
        return F.when(iso, to.cast("string")).when(named, by_name).otherwise(by_number)

    return F.coalesce(F.transform(F.array(new), rewritten)[0], value)


def _hashed(value: Column, key: str) -> Column:
    """Hexadecimal characters of the value's length."""
    return F.rpad(F.lit(""), F.length(value), F.sha2(F.concat(F.lit(key), value), 256))


def pseudonym(value: Column, kind: Column, key: str) -> Column:
    """The pseudonym of one match of ``PRIVATE``; values that are not valid stay as they are.

    ``kind`` is the number of the group that matched, 0 for the kinds without one.
    """
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return (F.when(kind == 1, _hashed(value, key + "secret"))
            .when(kind == 2, _birth(value, key))
            .when(kind == 3, _phone(value, key))
            .when(value.contains("@"), F.concat(F.left(F.sha2(F.concat(F.lit(key + "email"), F.lower(name)), 256), F.lit(16)), F.lit("@"), host))
            .when(value.contains(":"), _ipv6(value, key))
            .when(value.rlike("^[A-Z]"), _iban(value, key))
            .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), _social(value, key))
            .when(value.contains("."), _address(value, key))
            .otherwise(_card(value, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, n_private): every text with its personal data exchanged, and how much there was.

    Texts without personal data come back unchanged; a null text counts as empty.  Whoever holds
    ``key`` can reverse the permutations.
    """
    table = docs.select("doc_id", text_or_empty().alias("body"))
    table = table.withColumn("found", F.when(F.col("body").rlike(r"[\d@=:]"), F.regexp_extract_all("body", F.lit(PRIVATE), F.lit(0))))
    groups = [F.regexp_extract_all("body", F.lit(PRIVATE), F.lit(group)) for group in (1, 2, 3)]
    table = table.withColumn("groups", F.when(F.size("found") > 0, F.arrays_zip("found", *(g.alias(f"g{i}") for i, g in enumerate(groups, 1)))))
    kind = lambda m: F.when(m["g1"] != "", 1).when(m["g2"] != "", 2).when(m["g3"] != "", 3).otherwise(0)
    table = table.withColumn("new", F.transform("groups", lambda m: pseudonym(m["found"], kind(m), key)))
    between = F.split("body", PRIVATE, -1)
    woven = F.array_join(F.flatten(F.zip_with(between, F.col("new"), lambda text, value: F.array(text, F.coalesce(value, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("found", "new", lambda old, new: old != new), lambda x: x))
    return table.select("doc_id", F.when(F.size("found") > 0, woven).otherwise(F.col("body")).alias("text"),
                        F.when(F.size("found") > 0, changed).otherwise(0).cast("long").alias("n_private"))
