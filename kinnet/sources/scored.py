"""Reading scores stored as tuple text: ``(u'ID', u'ID', VALUE)``.

One anchored regular expression validates and splits each line on the JVM,
so ids keep every character (a final ``u`` included) and malformed lines are
rejected instead of shifting fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (u'ID', u'ID', VALUE): ids are one or more non-quote characters in single
# quotes with an optional u prefix; parts are separated by a comma and one space.
_ID = r"u?'([^'\"]+)'"
_NUMBER = r"([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)"
_TYPE = r"([01])"
RELATION_LINE = rf"^\({_ID}, {_ID}, {_NUMBER}\)$"
TYPE_LINE = rf"^\({_ID}, {_ID}, {_TYPE}\)$"


def _trimmed(c: str = "line") -> F.Column:
    return F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")


def parse_scored_lines(lines: DataFrame) -> DataFrame:
    """(line_id, kind, src, dst, value, valid, line) for every line; invalid lines have
    null fields. Use ``valid_scored_lines`` / ``rejected_scored_lines`` to split."""
    t = _trimmed()

    def part(k: int) -> F.Column:
        # Each pattern is a literal of its own, so it is compiled once and not for every row.
        return F.when((F.col("kind") == "relation") & t.rlike(RELATION_LINE), F.regexp_extract(t, RELATION_LINE, k)) \
            .when((F.col("kind") == "type") & t.rlike(TYPE_LINE), F.regexp_extract(t, TYPE_LINE, k))

    out = lines.select("line_id", "kind", part(1).alias("src"), part(2).alias("dst"),
                       part(3).try_cast("double").alias("value"), "line")
    # A number too large for a double parses as infinity: not a finite value.
    return out.withColumn("valid", F.col("value").isNotNull() & (F.abs(F.col("value")) < F.lit(float("inf"))))


def valid_scored_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_scored_lines(lines)
    return parsed.where("valid").select("line_id", "kind", "src", "dst", "value")


def rejected_scored_lines(lines: DataFrame) -> DataFrame:
    return parse_scored_lines(lines).where(~F.col("valid")).select("line_id", "kind", "line")
