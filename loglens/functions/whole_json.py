"""JSON texts parsed as a whole.

Spark's JSON functions stop after the first value and ignore what follows it.
A text is therefore parsed inside an array that ends with a seal, the text's own
hash. Text after the value breaks the array, adds elements to it or cuts the seal
off, and no text can hold its own hash, so one parse tells the value and that
nothing follows it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false"}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def whole_value(text: Column) -> Column:
    """VARIANT of a text that is one JSON value, else null."""
    framed = F.try_parse_json(F.concat(F.lit("[["), text, F.lit('],"'), seal(text), F.lit('"]')))

    def value(doc: Column) -> Column:
        items = F.try_variant_get(doc, "$[0]", "array<variant>")
        sealed = F.try_variant_get(doc, "$[1]", "string") == seal(text)
        return F.when(sealed & (F.size(items) == 1), F.get(items, 0))

    return once(framed, value)


def whole_object(text: Column, members: str) -> Column:
    """Struct of a text that is one JSON object, else null; members of another type are null.

    ``members`` lists names and types as in ``a:int,b:string``. Unlike a VARIANT
    the struct has no size limit as a whole.
    """
    framed = F.from_json(F.concat(F.lit("[["), text, F.lit('],[{"seal":"'), seal(text), F.lit('"}]]')),
                         f"array<array<struct<{members},seal:string>>>", STRICT)

    def value(parts: Column) -> Column:
        sealed = F.get(F.get(parts, 1), 0)["seal"] == seal(text)
        return F.when(sealed & (F.size(parts) == 2) & (F.size(parts[0]) == 1), parts[0][0])

    return once(framed, value)
