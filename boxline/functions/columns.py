"""Column building blocks, all built-in Spark expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("pts", "reb", "ast", "blk")

# Report leader columns per measure, and the dashboard category of each.
LEADER_COLUMNS = {
    "pts": "best_scorer",
    "reb": "best_rebounder",
    "ast": "best_assist",
    "blk": "best_blocker",
}
CATEGORIES = (
    ("scoring", "best_scorer"),
    ("rebounding", "best_rebounder"),
    ("assists", "best_assist"),
    ("blocks", "best_blocker"),
)


def player_name(first: Column | str = "player.first_name",
                last: Column | str = "player.last_name") -> Column:
    """First and last name joined by one space; null parts are skipped.

    Names are kept exactly as given: no trimming, case folding or Unicode
    normalisation. Two null parts give ''.
    """
    return F.concat_ws(" ", first, last)


def best_line(*cols: str) -> Column:
    """Aggregate keeping the greatest tuple of ``cols``, compared left to right.

    A null field sorts lowest. The struct form is deterministic where
    ``first`` or ``dropDuplicates`` would pick an arbitrary copy.
    """
    return F.max(F.struct(*[F.col(c) for c in cols]))


def leader(measure: str, name: str = "player_name") -> Column:
    """Aggregate naming the holder of the highest non-null ``measure``.

    Ties go to the smallest name (byte order of UTF-8, which is code-point
    order). ``~m`` reverses the order of every long without overflow, so
    the minimum of ``(~m, name)`` is the wanted row. Null when every value
    is null; a maximum of 0 still names a leader.
    """
    m = F.col(measure)
    return F.min(F.when(m.isNotNull(),
                        F.struct(F.bitwise_not(m).alias("k"), F.col(name).alias("n"))))["n"]


def latest(*cols: str) -> Column:
    """Aggregate keeping the row with the greatest leading columns.

    Used with ``landed_at, source_file`` first: rows equal there are copies,
    so the result does not depend on input order.
    """
    return F.max(F.struct(*[F.col(c) for c in cols]))


def current_rows(table: DataFrame, *cols: Column | str) -> DataFrame:
    """``id`` and ``cols`` (by default every column) of the current row of each id.

    The current row is the last one landed, ties to the greatest source file.
    """
    if not cols:
        cols = tuple(c for c in table.columns if c != "id")
    kept = table.select("id", F.struct("landed_at", "source_file").alias("_order"), F.struct(*cols).alias("_row"))
    newest = kept.groupBy("id").agg(F.max(F.struct("_order", "_row")).alias("_newest"))
    rows = newest.select("id", "_newest._row.*")
    return rows.select(*table.columns) if set(rows.columns) == set(table.columns) else rows


def round_half_even(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with halves to even (``bround``)."""
    return F.bround(c, digits)


def nonblank(c: Column) -> Column:
    """True for a non-null, non-empty string."""
    return c.isNotNull() & (c != F.lit(""))


# ---------------------------------------------------------------------------
# JSON held in a VARIANT column.

def parse_json(c: Column | str) -> Column:
    """VARIANT of a JSON text, SQL null when the text is not valid JSON."""
    return F.try_parse_json(c if isinstance(c, Column) else F.col(c))


def json_kind(v: Column) -> Column:
    """Kind of a VARIANT value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, ..."""
    return F.schema_of_variant(v)


def as_array(v: Column) -> Column:
    """The elements of a JSON array, null when ``v`` is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL null when absent."""
    return F.variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    return json_kind(v).startswith("OBJECT")


def integral(v: Column) -> Column:
    """A JSON number with no fractional part, as bigint; else null.

    ``try_variant_get`` alone would also turn the string "7" into 7 and
    truncate 2.5 to 2, so the kind is checked first.
    """
    kind = json_kind(v)
    as_long = F.try_variant_get(v, "$", "bigint")
    as_dec = F.try_variant_get(v, "$", "decimal(38,9)")
    exact = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    numeric = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    return F.when(exact | (numeric & (as_dec == as_long.cast("decimal(38,9)"))), as_long)


def text(v: Column) -> Column:
    """A JSON string's value, null for any other kind."""
    return F.when(json_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_int(v: Column) -> Column:
    """A JSON integer that fits a 32-bit int, else null."""
    n = integral(v)
    return F.when(n.between(-(2 ** 31), 2 ** 31 - 1), n.cast("int"))


def flatten_one_level(doc: Column) -> Column:
    """Elements of a JSON document with one level of array nesting removed.

    An array's array elements are replaced by their own elements and other
    elements stay; a non-array document gives itself. Order is kept.
    """
    return F.when(
        as_array(doc).isNotNull(),
        F.flatten(F.transform(as_array(doc),
                              lambda e: F.coalesce(as_array(e), F.array(e)))),
    ).otherwise(F.array(doc))


def top_level_count(doc: Column) -> Column:
    """Number of top-level elements, 1 for a non-array document."""
    return F.when(as_array(doc).isNotNull(), F.size(as_array(doc))).otherwise(1)
