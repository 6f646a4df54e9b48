"""Pseudonyms for the client addresses in log lines.

An address is mapped to 64 bits by a keyed permutation (a Feistel network over
SHA-256), so two addresses never share a pseudonym, and without the secret neither
can be worked out from the other, although all addresses could be listed.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PART = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Four groups that no further digits or groups touch.
ADDRESS = rf"(?<![0-9])(?<![0-9]\.){_PART}(?:\.{_PART}){{3}}(?!\.?[0-9])"
ROUNDS = 4


def _pseudonym(address: Column, secret: Column) -> Column:
    parts = F.split(address, r"\.")
    left = F.lit(0).cast("long")
    right = sum((parts[i].cast("long") * (1 << 8 * (3 - i)) for i in range(1, 4)), parts[0].cast("long") * (1 << 24))
    return F.concat(F.lit("ip-"), _permuted(left, right, secret))


def _permuted(left: Column, right: Column, secret: Column) -> Column:
    """16 hexadecimal digits for the two 32-bit halves of a block."""
    halves = F.struct(left.alias("left"), right.alias("right"))

    def mixed(half: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", secret, turn.cast("string"), half["right"].cast("string")), 256)
        return F.struct(half["right"].alias("left"),
                        half["left"].bitwiseXOR(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")).alias("right"))

    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, mixed,
                       lambda half: F.concat(F.lpad(F.hex(half["left"]), 8, "0"), F.lpad(F.hex(half["right"]), 8, "0")))
    return F.lower(done)


def pseudonymise_addresses(lines: DataFrame, secret: str | None = None, text: str = "value") -> DataFrame:
    """``lines`` with every IPv4 address in ``text`` replaced, and ``addresses``, how many there were.

    Equal secrets give equal pseudonyms, so that tables written at different times can be
    joined; without one, a fresh secret serves this call only. It travels as a
    row of data, never as a constant, which plans and error messages would show.
    """
    key = lines.sparkSession.createDataFrame([(secret or secrets.token_hex(32),)], "_secret string")
    found, rest = F.regexp_extract_all(text, F.lit(ADDRESS), F.lit(0)), F.split(text, ADDRESS, -1)
    joined = F.array_join(F.zip_with("_rest", "_found", lambda before, address: F.concat(
        before, F.coalesce(_pseudonym(address, F.col("_secret")), F.lit("")))), "")
    return (lines.crossJoin(F.broadcast(key)).withColumn("_found", found).withColumn("_rest", rest)
            .withColumn(text, F.when(F.size("_found") > 0, joined).otherwise(F.col(text)))
            .withColumn("addresses", F.greatest(F.size("_found"), F.lit(0))).drop("_found", "_rest", "_secret"))
