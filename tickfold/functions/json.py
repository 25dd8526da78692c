"""Strict JSON parsing to VARIANT, and epochs that can't fail a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of the years 1 to 9999.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def parse_json(text: Column) -> Column:
    """``text`` as VARIANT if it is exactly one JSON value, else NULL.

    Spark's own parser stops after the first value and ignores what follows.
    Here the text is read as the first of two array elements, so anything
    after its value breaks the array or moves the last element.  That one is a
    hash of the text, which the text itself can't hold.
    """
    mark = F.xxhash64(text).cast("string")

    def value(pair: Column) -> Column:
        whole = (F.try_variant_get(pair, "$[1]", "string") == mark) & F.variant_get(pair, "$[2]", "variant").isNull()
        return F.when(whole, F.variant_get(pair, "$[0]", "variant"))

    # Bound to a name by transform, so that the text is parsed once.
    return F.get(F.transform(F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))), value), F.lit(0))


def epoch_millis(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp; NULL outside the years 1 to 9999."""
    return F.when(millis.between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(millis))
