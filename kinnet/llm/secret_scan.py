"""Secrets in texts: fixed patterns, and strings that pass tests of randomness.

The patterns find assignments to names like ``password``, access key ids and long hex
strings. Besides, every long run of letters and digits is held against the alphabet its
characters suggest (digits, letters, hex, base 32, base 36 or base 64): are its symbols spread
evenly (chi-squared), do low and high symbols alternate by chance (runs), are neighbours
uncorrelated (serial correlation)? Strings without digits may be long words, so for them it
counts as well how many letters are those that words have most. Runs that fail are ordinary text. Which p-value counts
as failing is set for each alphabet and length class by the Benjamini-Hochberg procedure
over the whole corpus, so that the share of real secrets lost stays near ``loss`` however
many strings of a length there are.

Everything is Spark expressions on one row; only counts of p-values are shuffled. A null
text counts as empty and has no secrets. Positions are code points, end exclusive. Repeated
rows are searched each for itself. Other columns pass through, except for one named secrets,
which the result replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.llm.columns import free_name
from kinnet.sources.tables import read_table

#: The first letters are named ahead, so that most places in a text fail at once.
ASSIGN = (r"""(?=[apstAPST])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: A whole run of symbols that may be an encoded secret. Without the look back, every letter of a word would be tried as a start.
ENCODED = r"(?<![\w+/-])[\w+/-]{16,}"
#: Most letters of ordinary words in European languages are among these.
COMMON = "ETAOINSRHLetaoinsrhl"
#: Name, pattern of the whole string, and symbols in order of value.
ALPHABETS = (
    ("digits", "^[0-9]+$", "0123456789"),
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", "0123456789ABCDEF"),
    ("letters", "^([A-Z]?[a-z]+|[A-Z]+)$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("mixed", "^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "^([0-9a-z]+|[0-9A-Z]+)$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base64", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
_SPANS = "array<struct<start:int,end:int,text:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_spans(text: Column, pattern: str) -> Column:
    """(start, end, text) of the leftmost non-overlapping matches, in order."""
    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + pair["gap"]
        end = begin + F.length(pair["text"])
        one = F.struct(begin.alias("start"), end.alias("end"), pair["text"].alias("text"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(one)).alias("out"))

    def add_some(done: Column, some: Column) -> Column:
        own = F.aggregate(some, F.struct(done["at"].alias("at"), F.array().cast(_SPANS).alias("out")), add)
        return F.struct(own["at"].alias("at"), F.concat(done["out"], F.array(own["out"])).alias("out"))

    # Appending copies a list, so finds are gathered in short lists first.
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("out"))
    lists = lambda all_: F.transform(F.sequence(F.lit(1), F.size(all_), F.lit(100)), lambda k: F.slice(all_, k, F.lit(100)))

    def placed(found: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), lambda s: F.length(s))
        pairs = F.zip_with(F.slice(between, 1, F.size(found)), found,
                           lambda gap, s: F.struct(gap.alias("gap"), s.alias("text")))
        spans = _once(pairs, lambda all_: F.flatten(F.aggregate(lists(all_), start, add_some)["out"]))
        return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(_SPANS))

    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def find_inside(spans: Column, pattern: str) -> Column:
    """(start, end, text) of the matches inside the texts of ``spans``, in order."""
    return F.flatten(F.transform(spans, lambda s: F.transform(find_spans(s["text"], pattern), lambda f: F.struct(
        (s["start"] + f["start"]).alias("start"), (s["start"] + f["end"]).alias("end"), f["text"].alias("text")))))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution (logistic approximation, error below 0.0002)."""
    return _once(F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0)),
                 lambda z: 1 / (1 + F.exp(1.5976 * z + 0.070565 * z * z * z)))


def alphabet_of(token: Column) -> Column:
    """The name of the smallest alphabet that holds the token."""
    name = F.lit(ALPHABETS[-1][0])
    for other, pattern, _ in reversed(ALPHABETS[:-1]):
        name = F.when(token.rlike(pattern), other).otherwise(name)
    return name


def randomness(token: Column) -> Column:
    """p-value of the token as a random string over its alphabet; small means ordinary text.

    The smallest of the tests' p-values, times their number for having tried so many.
    """
    total = lambda a, f: F.aggregate(a, F.lit(0.0), lambda s, y: s + f(y))

    def of_kind(kind: Column) -> Column:
        plain = (F.when(kind == "base64", F.translate(token, "-_", "+/")).when(kind == "mixed", token)
                 .otherwise(F.upper(token)))
        symbols = F.lit(ALPHABETS[-1][2])
        for name, _, letters in ALPHABETS[:-1]:
            symbols = F.when(kind == name, letters).otherwise(symbols)
        return F.struct(F.filter(F.split(plain, ""), lambda c: c != "").alias("chars"),
                        plain.alias("plain"), symbols.alias("symbols"))

    def tests(x: Column) -> Column:
        chars, n, k = x["chars"], F.size(x["chars"]).cast("double"), F.length(x["symbols"]).cast("double")
        counts = F.transform(F.array_distinct(chars), lambda c: n - F.length(F.replace(x["plain"], c, F.lit(""))))
        chi2 = k / n * total(counts, lambda c: c * c) - n
        even = 2 / (9 * (k - 1))
        p_even = _tail((F.pow(F.greatest(chi2, F.lit(0.0)) / (k - 1), F.lit(1 / 3)) - 1 + even) / F.sqrt(even))
        values = F.transform(chars, lambda c: F.instr(x["symbols"], c).cast("double") - (k + 1) / 2)
        common = lambda s: (F.length(s) - F.length(F.translate(s, COMMON, ""))).cast("double")
        share = F.greatest(common(x["symbols"]) / k, F.lit(1e-6))
        p_common = _tail((common(x["plain"]) - n * share) / F.sqrt(n * share * (1 - share)))
        return _once(F.least(p_even, _once(values, lambda v: order_tests(v, n))), lambda least: F.least(
            F.lit(1.0), F.when(x["plain"].rlike("[0-9]"), 3 * least).otherwise(4 * F.least(least, p_common))))

    def order_tests(values: Column, n: Column) -> Column:
        pairs = F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        runs = 1 + total(pairs, lambda p: F.when((p["a"] > 0) != (p["b"] > 0), 1.0).otherwise(0.0))
        spread = lambda mean: F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-6)))
        high = total(values, lambda v: F.when(v > 0, 1.0).otherwise(0.0))
        mean = _once(high, lambda high: 2 * high * (n - high) / n + 1)
        p_runs = 2 * _tail(_once(mean, lambda mean: F.abs(runs - mean) / spread(mean)))
        power = F.greatest(total(values, lambda v: v * v), F.lit(1e-6))
        serial = total(pairs, lambda p: p["a"] * p["b"]) / power
        return F.least(p_runs, 2 * _tail(F.abs(serial) * F.sqrt(n)))

    return _once(_once(alphabet_of(token), of_kind), tests)


def _class_of(token: Column) -> Column:
    return F.concat_ws(":", alphabet_of(token), F.floor(2 * F.log2(F.length(token).cast("double"))).cast("string"))


def ordinary_limits(texts: DataFrame, loss: float = 0.05) -> dict[str, float]:
    """For each alphabet and length class the p-value up to which strings are ordinary text.

    ``texts`` has a column ``text``. p-values are counted in steps of a quarter power of two.
    """
    tokens = texts.select(F.explode(find_spans(F.col("text"), ENCODED)["text"]).alias("token"))
    step = F.floor(-4 * F.log2(randomness(F.col("token")))).cast("int")
    counts = tokens.groupBy(_class_of(F.col("token")).alias("class"), step.alias("step")).count().collect()
    limits: dict[str, float] = {}
    for name in {r["class"] for r in counts}:
        own = sorted(((r["step"], r["count"]) for r in counts if r["class"] == name), reverse=True)
        total, seen, limits[name] = sum(c for _, c in own), 0, 0.0
        for at, count in own:
            seen += count
            if 2 ** (-at / 4) <= loss * seen / total:
                limits[name] = 2 ** (-at / 4)
    return limits


def scan_secrets(docs: DataFrame, text_col: str = "text", loss: float = 0.05) -> DataFrame:
    """``docs`` with ``secrets``: (start, kind order, end, kind) of every find, by start.

    Kinds are assign, access and hex from the patterns, and random from the tests.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    limits = ordinary_limits(docs.select(text.alias("text")), loss)
    table = F.create_map(*[F.lit(x) for pair in sorted(limits.items()) for x in pair]) if limits else None
    encoded = free_name(docs, "encoded")
    found = {
        "assign": F.filter(find_spans(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["text"], ASSIGN, 2)) >= 6),
        # Key ids and hex strings consist of symbols of encoded strings and are longer than the shortest ones.
        "access": find_inside(F.col(encoded), ACCESS),
        "hex": find_inside(F.col(encoded), HEX),
    }
    if table is not None:
        found["random"] = F.filter(encoded, lambda s: randomness(s["text"]) > F.coalesce(
            F.element_at(table, _class_of(s["text"])), F.lit(0.0)))

    def named(order: int, kind: str) -> Column:
        return F.transform(found[kind], lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    secrets = F.sort_array(F.concat(*[named(k, kind) for k, kind in enumerate(found)]))
    return docs.withColumn(encoded, find_spans(text, ENCODED)).withColumn("secrets", secrets).drop(encoded)


def scan_secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = scan_secrets(read_table(spark, base_dir, "documents", "doc_id", "text"))
    said = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(said(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        said(F.col("secrets")).alias("spans"))
