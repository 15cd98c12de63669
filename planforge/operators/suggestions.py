"""Allowed values that a mistyped value was probably meant to be.

Values are compared by edit distance, but only where they can be near.  Two
short texts that differ in at most n characters become equal when at most n
characters are left out of each.  Of a longer text cut in n + 1 parts, one part
at least stays as it is under n edits, moved by n places at most.  So near
values share a key, and an equi-join on keys finds them all.

Equal texts are looked for first, then those one edit away, then those two
away, each time only for values that have found none: codes that fill their
range have hundreds of others within two edits, but nearly always a nearer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planforge.functions.text import strip_ws
from planforge.session import shared_dir

FARTHEST = 2
# Values longer than this are found by their parts.
SHORT = 24


def _without_each(text: Column) -> Column:
    """The text without each of its characters in turn."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _shortened(text: Column, most: int) -> Column:
    """The text and all that is left of it without up to ``most`` of its characters."""
    found = last = F.array(text)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, _without_each)))
        found = F.concat(found, last)
    return found


def _parts(text: Column, length: Column, distance: int, moved: Column) -> Column:
    """Keys of the parts that a text of ``length`` is cut into, as found ``moved`` places further on."""
    def part(number: Column) -> Column:
        start, end = (F.floor(length * n / (distance + 1)).cast("int") for n in (number, number + 1))
        return F.when(start + moved >= 0, F.concat_ws(":", length, number, F.substring(text, start + moved + 1, end - start)))

    return F.transform(F.sequence(F.lit(0), F.lit(distance)), part)


def _keys_of_listed(text: Column, distance: int) -> Column:
    return F.when(F.length(text) <= SHORT, _shortened(text, distance)).otherwise(_parts(text, F.length(text), distance, F.lit(0)))


def _keys_of_wanted(text: Column, distance: int) -> Column:
    """Keys of all listed texts that may be within ``distance``, whatever their length."""
    off, none = F.sequence(F.lit(-distance), F.lit(distance)), F.array().cast("array<string>")
    long = F.filter(F.transform(off, lambda longer: F.length(text) + longer), lambda length: length > SHORT)
    parts = F.flatten(F.transform(long, lambda length: F.flatten(F.transform(off, lambda moved: _parts(text, length, distance, moved)))))
    short = F.when(F.length(text) <= SHORT + distance, _shortened(text, distance)).otherwise(none)
    return F.array_compact(F.concat(short, parts))


def _hashed(keys: Column) -> Column:
    return F.explode(F.array_distinct(F.transform(keys, lambda key: F.xxhash64(key)))).alias("_KEY")


def _at_distance(wanted: DataFrame, allowed: DataFrame, distance: int) -> DataFrame:
    """Allowed values at ``distance`` from wanted ones that have no nearer one."""
    left = wanted.select("COLUMN_NAME", "VALUE", "_PLAIN", _hashed(_keys_of_wanted(F.col("_PLAIN"), distance)))
    right = allowed.select("COLUMN_NAME", "SUGGESTION", "_NEAR", _hashed(_keys_of_listed(F.col("_NEAR"), distance)))
    # A value has up to hundreds of keys, so a list that looks small enough to broadcast isn't.
    pairs = left.join(right.hint("merge"), ["COLUMN_NAME", "_KEY"]).where(F.levenshtein("_PLAIN", "_NEAR", distance) == distance)
    return pairs.select("COLUMN_NAME", "VALUE", "SUGGESTION").distinct()


def suggest_values(table: DataFrame, options: DataFrame, columns: list[str]) -> DataFrame:
    """The nearest allowed values for each value of ``columns`` that isn't allowed.

    ``options`` lists allowed values as COLUMN_NAME and VALUE; a value that
    equals one exactly, or is NULL, is passed over.  Distances are between
    texts without outer white space, whatever their case.  Returned are
    COLUMN_NAME, VALUE, SUGGESTION, DISTANCE and DRAFT_ROWS, the rows that hold
    the value: a row for each of the nearest allowed values up to a distance of
    two, or one without a suggestion if there is none.
    """
    shared_dir(table.sparkSession)  # where checkpoints go
    plain = lambda: F.lower(strip_ws("VALUE")).alias("_PLAIN")
    listed = options.where(F.col("COLUMN_NAME").isin(columns) & F.col("VALUE").isNotNull()).select("COLUMN_NAME", "VALUE").distinct()
    held = table.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot([], columns, "COLUMN_NAME", "VALUE").where("VALUE is not null")
    counted = held.withColumn("_HELD", F.lit(1)).union(listed.withColumn("_HELD", F.lit(0))).groupBy("COLUMN_NAME", "VALUE").agg(
        F.sum("_HELD").alias("DRAFT_ROWS"), F.min("_HELD").alias("_UNLISTED")
    )
    wanted = counted.where("_UNLISTED = 1").select("COLUMN_NAME", "VALUE", "DRAFT_ROWS", plain()).checkpoint()

    allowed = listed.select("COLUMN_NAME", F.col("VALUE").alias("SUGGESTION"), plain().alias("_NEAR")).where("_NEAR != ''")
    best, left = None, wanted
    for distance in range(FARTHEST + 1):
        near = _at_distance(left, allowed, distance).checkpoint()
        left = left.join(near, ["COLUMN_NAME", "VALUE"], "left_anti")
        near = near.withColumn("DISTANCE", F.lit(distance))
        best = best.union(near) if best else near
    return wanted.join(best, ["COLUMN_NAME", "VALUE"], "left").select("COLUMN_NAME", "VALUE", "SUGGESTION", "DISTANCE", "DRAFT_ROWS")
