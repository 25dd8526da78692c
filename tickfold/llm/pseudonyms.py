"""Replace personal numbers, dates and addresses by pseudonyms of the same form.

Values that pass validation are permuted by a keyed Feistel network within their own format:
a digit stays a digit, a small letter a small letter, separators stay where
they are, and card numbers keep a valid check digit.  The same value becomes
the same pseudonym in every document, so records stay linked, and different
values never meet.  The key decides the permutation; keep it secret.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.llm.frames import free_names, quoted, without

ROUNDS = 8
PHONE = r"(?<![0-9])\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
#: Groups of digits up to the next value of another kind; card numbers are looked for within.
DIGITS = rf"(?<![0-9])[0-9](?:(?:[ -](?!{'|'.join((MAIL, DATE, SOCIAL, ADDRESS))}))?[0-9]){{12,}}+"
#: Order matters where two could start at the same place.
ANY = "|".join((MAIL, DATE, SOCIAL, ADDRESS, PHONE, DIGITS))
#: A card number among other numbers has no group but its last under four digits,
#: or lists of small numbers would be full of them.
_NEXT = "(?:(?<=[0-9]{4})[ -])?[0-9]"
#: The numbers that most issuers give out, which come before others that overlap them.
USUAL_CARDS = [f"^[ -]?(?:(?:4[0-9]|5[1-5]|2[2-7]|35|6[0-9])(?:{_NEXT}){{14}}|3[47](?:{_NEXT}){{13}})(?![0-9])"]
OTHER_CARDS = [f"^[ -]?[0-9](?:{_NEXT}){{{n - 1}}}(?![0-9])" for n in range(19, 12, -1)]
FIRST_DAY, N_DAYS = "1900-01-01", 73_049  # up to 2099-12-31


def _steps(state: Column, step: Callable[[Column, Column], Column], rounds: int = ROUNDS) -> Column:
    """``step(state, round)`` applied in turn."""
    return F.aggregate(F.array(*[F.lit(i) for i in range(rounds)]), state, step)


def permute_text(value: Column, key: str) -> Column:
    """A keyed permutation of the texts of one format.

    Each round shifts the characters of one half, each within its class, by
    amounts that hash the other half.
    """
    half = F.floor(F.length(value) / 2).cast("int")

    def shift(c: Column, by: Column) -> Column:
        turn = lambda first, n: F.chr(F.pmod(F.ascii(c) - ord(first) + by, F.lit(n)) + ord(first))
        return (F.when(c.between("0", "9"), turn("0", 10)).when(c.between("a", "z"), turn("a", 26)).when(c.between("A", "Z"), turn("A", 26)).otherwise(c))

    def one(state: Column, i: Column) -> Column:
        moved = F.transform(F.split(state["a"], ""), lambda c, at: shift(c, F.pmod(F.xxhash64(F.lit(key), i, state["b"], at), F.lit(1 << 40))))
        return F.struct(state["b"].alias("a"), F.array_join(moved, "").alias("b"))

    start = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))
    done = _steps(start, one)
    return F.concat(done["a"], done["b"])


def permute_number(value: Column, size: int, key: str) -> Column:
    """A keyed permutation of 0 .. ``size`` - 1: a Feistel network over the next
    even number of bits, repeated until the result is in range."""
    bits = (size - 1).bit_length() + 1 >> 1
    low = (1 << bits) - 1

    def one(state: Column, i: Column) -> Column:
        left, right = F.shiftright(state, bits), state.bitwiseAND(F.lit(low))
        return F.shiftleft(right, bits).bitwiseOR(left.bitwiseXOR(F.xxhash64(F.lit(key), i, right).bitwiseAND(F.lit(low))))

    if 1 << 2 * bits == size:
        return _steps(value.cast("long"), one)
    # At least a quarter of the numbers are in range; 256 tries fail once in 2 ** 100.
    again = lambda x, i: F.when((i > 0) & (x < size), x).otherwise(_steps(x, one))
    return F.aggregate(F.sequence(F.lit(0), F.lit(255)), value.cast("long"), again)


def luhn_digit(digits: Column) -> Column:
    """The check digit that makes ``digits`` and it a valid card number."""
    reverse = F.reverse(digits)
    total = F.aggregate(F.transform(F.split(reverse, ""), lambda c, i: F.when(i % 2 == 1, c.cast("int")).otherwise(
        F.floor(c.cast("int") / 5).cast("int") + (c.cast("int") * 2) % 10)), F.lit(0), lambda a, x: a + x)
    return F.pmod(-total, F.lit(10)).cast("string")


def _put_back(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by ``digits`` in order."""
    state = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    step = lambda s, c: F.when(c.between("0", "9"), F.struct(F.concat(s["text"], F.substring(digits, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next"))).otherwise(
        F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next")))
    return F.aggregate(F.split(shape, ""), state, step)["text"]


def is_card(value: Column) -> Column:
    """Whether ``value`` has as many digits as a card number and the right check digit."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.length(digits).between(13, 19) & (luhn_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1)))


def _cut(run: Column, forms: list[str]) -> Column:
    """``run`` as an array of (text, valid), cut around the valid card numbers of these ``forms``."""
    part = lambda text, valid: F.struct(text.alias("text"), F.lit(valid).alias("valid"))

    def cut(groups: Column) -> Column:
        def card_at(at: Column) -> Column:
            # No form has more than five groups.
            ahead = F.array_join(F.slice(groups, at, F.lit(5)), "")
            return F.struct(at.alias("at"), F.get(F.filter(F.array(*[F.regexp_extract(ahead, form, 0) for form in forms]), is_card), F.lit(0)).alias("card"))

        between = lambda start, end: part(F.array_join(F.slice(groups, start, end - start), ""), False)
        cards = F.filter(F.transform(F.sequence(F.lit(1), F.size(groups)), card_at), lambda x: x["card"].isNotNull())
        start = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<text: string, valid: boolean>>").alias("parts"))
        step = lambda s, x: F.when(x["at"] < s["next"], s).otherwise(F.struct(
            (x["at"] + F.size(F.regexp_extract_all(x["card"], F.lit("[0-9]+"), F.lit(0)))).alias("next"),
            F.concat(s["parts"], F.array(between(s["next"], x["at"]), part(x["card"], True))).alias("parts")))
        return F.aggregate(cards, start, step, lambda s: F.concat(s["parts"], F.array(between(s["next"], F.size(groups) + 1))))

    # A lambda's argument is computed once, however often it is used.
    groups = F.regexp_extract_all(run, F.lit("[ -]?[0-9]+"), F.lit(0))
    return F.filter(F.transform(F.array(groups), cut)[0], lambda x: x["text"] != "")


def card_parts(run: Column) -> Column:
    """Groups of digits as an array of (text, valid), cut around each valid card number."""
    whole = lambda x: F.array(F.struct(x["text"].alias("text"), F.lit(True).alias("valid")))
    return F.flatten(F.transform(_cut(run, USUAL_CARDS), lambda x: F.when(x["valid"] | is_card(x["text"]), whole(x)).otherwise(_cut(x["text"], OTHER_CARDS))))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; what isn't valid stays as it is."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new_body = permute_text(body, f"{key}/card")
    card = F.when(is_card(value), _put_back(value, F.concat(new_body, luhn_digit(new_body)))).otherwise(value)
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    date = F.when(day.between(0, N_DAYS - 1), F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(day, N_DAYS, f"{key}/date").cast("int")), "yyyy-MM-dd")).otherwise(value)
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = permute_number(F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p), 1 << 32, f"{key}/address")
    address = F.when(F.forall(parts, lambda p: p < 256), F.array_join(F.transform(F.array(*[F.lit(i) for i in (24, 16, 8, 0)]), lambda s: F.pmod(F.floor(number / F.pow(F.lit(2), s)), F.lit(256)).cast("long").cast("string")), ".")).otherwise(value)
    mail = F.concat(permute_text(F.substring_index(value, "@", 1), f"{key}/mail"), F.lit("@"), F.substring_index(value, "@", -1))
    return (F.when(value.contains("@"), mail).when(value.rlike(f"^{DATE}$"), date).when(value.rlike(f"^{SOCIAL}$"), permute_text(value, f"{key}/social"))
            .when(value.rlike(f"^{ADDRESS}$"), address).when(value.startswith("+"), permute_text(value, f"{key}/phone")).otherwise(card))


def pseudonymise(docs: DataFrame, key: str, *, text_column: str = "text", count_column: str = "n_replaced") -> DataFrame:
    """``docs`` with every valid personal value in the text replaced by its
    pseudonym under ``key``, and how many were.

    Found are mail addresses (the part before the @ is replaced), calendar dates as yyyy-mm-dd,
    social security numbers, IPv4 addresses, international phone numbers and card
    numbers with a right check digit, also next to other numbers.  Null texts stay null, with a count of 0.  A column named
    like ``count_column`` is replaced.
    """
    text = quoted(text_column)
    (values,) = free_names(docs, ["values"])
    parts = lambda v: F.when(v.rlike("^[0-9 -]{13,}$"), card_parts(v)).otherwise(F.array(F.struct(v.alias("text"), F.lit(True).alias("valid"))))
    replaced = F.transform(F.col(values), lambda v: F.transform(parts(v), lambda x: F.struct(
        x["text"].alias("old"), F.when(x["valid"], pseudonym(x["text"], key)).otherwise(x["text"]).alias("new"))))
    between = F.split(text, ANY)
    joined = F.array_join(F.zip_with(between, F.col(values), lambda b, v: F.concat(b, F.coalesce(F.array_join(v["new"], ""), F.lit("")))), "")
    return (docs.withColumn(values, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).withColumn(values, replaced)
            .withColumn(text_column, F.when(F.size(values) > 0, joined).otherwise(text))
            .select(*without(docs, [count_column]), F.coalesce(F.size(F.filter(F.flatten(values), lambda v: v["old"] != v["new"])), F.lit(0)).alias(count_column)))
