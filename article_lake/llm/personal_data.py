"""Personal data in texts: fixed formats, and what their contexts give away.

Identifiers in a fixed format are the seeds. The words before them become patterns, and patterns and the
identifiers they precede are scored in turns: a pattern counts for a kind if nearly all known identifiers it
precedes are of that kind, and an identifier of unknown format takes the kind of its patterns. How many of those
a pattern precedes doesn't matter, unless they can't be of the kind at all. Patterns that hold then mark
such identifiers everywhere. All of it is built-in functions; texts are read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from article_lake.session import run_folder

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
#: The formats, written so that no run of characters is read again from each of its places. A card number is
#: a whole chain of digits with single spaces or hyphens, so only chains of the right length are matched.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What an identifier in another format may look like: spelt-out addresses and long numbers.
LOOSE = rf"(?<!{_LOCAL}){_LOCAL}++ ?[\[({{] ?(?:at|AT) ?[\])}}] ?[A-Za-z0-9.-]+|(?<![0-9A-Za-z])[0-9(][0-9() ./-]{{5,}}[0-9](?![0-9A-Za-z])"
#: A pattern holds with this many different identifiers of one kind, and this share of all known
#: ones it precedes and of unknown ones whose shape speaks against the kind.
MIN_SEEDS = 8
MIN_SHARE = 0.9

_DATE = "^(?:19|20)[0-9]{2}([-/.])[0-9]{1,2}\\1[0-9]{1,2}$|^[0-9]{1,2}([-/.])[0-9]{1,2}\\2(?:19|20)[0-9]{2}$"
_BYTE = "0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"


def _luhn(digits: Column) -> Column:
    """Whether the digits sum up to a multiple of ten, every second one from the right doubled."""
    back = F.reverse(digits)

    def value(i: Column) -> Column:
        once = F.substring(back, i, F.lit(1)).cast("int")
        twice = once * 2
        return F.when(i % 2 == 1, once).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == "card":
        return _luhn(digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _fits(kind: str, value: Column) -> Column:
    """Whether an identifier in another format may be of this kind, by its letters and digits."""
    spelt, digits = value.rlike("[A-Za-z]"), F.length(F.regexp_replace(value, "[^0-9]", ""))
    if kind == "email":
        return spelt
    if kind == "ip":
        return value.rlike(r"^[^0-9A-Za-z]*[0-9]{1,3}(?:[^0-9A-Za-z]+[0-9]{1,3}){3}$")
    return ~spelt & ~value.rlike(_DATE) & (digits.between(12, 19) if kind == "card" else digits.between(5, 15))


def _fits_its_kind() -> Column:
    """``_fits`` for the columns ``value`` and ``kind``."""
    return reduce(Column.__or__, ((F.col("kind") == k) & _fits(k, F.col("value")) for k in KINDS))


def _located(text: Column, pattern: str, found: Column) -> Column:
    """Each match in ``found`` with its place and the two words before it, in lower case."""
    between = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, match: F.struct(
        F.char_length(gap).alias("gap"), F.char_length(match).alias("size")))
    none = F.array().cast("array<int>")
    ends = F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), none.alias("ends")),
        lambda a, s: F.struct((a["at"] + s["gap"] + s["size"]).alias("at"), F.concat(a["ends"], F.array(a["at"] + s["gap"] + s["size"])).alias("ends")),
    )["ends"]

    def place(match: Column, i: Column) -> Column:
        end = F.get(ends, i)
        # Read backwards, so that only the last two words are looked at, whatever stands before them.
        before = F.lower(F.reverse(F.regexp_extract(F.reverse(F.get(between, i)), r"^\s*+(\S++\s++\S++)", 1)))
        return F.struct((end - F.char_length(match)).alias("start"), end.alias("end"), match.alias("value"), before.alias("before"))

    return F.when(F.size(found) > 0, F.transform(found, place))


def _scan(docs: DataFrame) -> DataFrame:
    """One column of located matches per kind, and ``loose`` ones; null where there are none."""
    patterns = PATTERNS | {"loose": LOOSE}
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), text.alias("text"))
    rows = rows.withColumns({f"m_{k}": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in patterns.items()})
    rows = rows.select("doc_id", "row", *(_located(F.col("text"), p, F.col(f"m_{k}")).alias(k) for k, p in patterns.items()))
    return rows.withColumns({k: _kept(k) for k in KINDS})


def _kept(kind: str) -> Column:
    return F.filter(kind, lambda m: _valid(kind, m["value"]))


def context_patterns(instances: DataFrame) -> DataFrame:
    """The patterns (``before``, ``kind``) that hold, from ``before``, ``value`` and ``kind`` (null: unknown).

    In each round a pattern is scored by what it precedes, and unknown identifiers take a kind from the
    patterns that hold. Rounds end when no pattern is added.
    """
    graph = instances.where("before != ''").groupBy("before", "value").agg(F.max("kind").alias("kind")).checkpoint(eager=True)
    held = 0
    while True:
        against = {k: F.count_if(F.col("kind").isNull() & ~_fits(k, F.col("value"))).alias(f"not_{k}") for k in KINDS}
        sums = graph.groupBy("before").agg(F.count("kind").alias("n"), *(F.count_if(F.col("kind") == k).alias(k) for k in KINDS), *against.values())
        best = F.array_max(F.array(*(F.struct(F.col(k).alias("n"), F.lit(k).alias("kind"), F.col(f"not_{k}").alias("against")) for k in KINDS)))
        patterns = sums.select("before", "n", best.alias("best")).where((F.col("best.n") >= MIN_SEEDS) & (F.col("best.n") >= MIN_SHARE * (F.col("n") + F.col("best.against"))))
        patterns = patterns.select("before", F.col("best.kind").alias("kind")).checkpoint(eager=True)
        now = patterns.count()
        if now <= held:
            return patterns
        held = now
        learned = graph.where("kind IS NULL").select("before", "value").join(patterns, "before").where(_fits_its_kind()).groupBy("value").agg(F.max("kind").alias("learned"))
        graph = graph.join(learned, "value", "left").select("before", "value", F.coalesce("kind", "learned").alias("kind")).checkpoint(eager=True)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (spans in a fixed format) and ``more`` (spans found by context) for every row:
    kind, start and end (exclusive) in code points, by kind, then start. A null or empty text has none."""
    spark = docs.sparkSession
    folder = run_folder(spark, "personal_data")
    _scan(docs).write.parquet(folder)  # places only, no texts
    found = spark.read.parquet(folder)
    spans = [F.transform(F.coalesce(k, F.array().cast("array<struct<start int, end int, value string, before string>>")), _span(k)) for k in KINDS]
    base = F.concat(*spans)
    # A loose match that overlaps a seed is no news.
    free = F.filter("loose", lambda m: ~F.exists(base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    unknown = found.where("loose IS NOT NULL").select("row", F.explode(free).alias("m")).select("row", "m.*")
    seeds = [found.where(F.col(k).isNotNull()).select(F.explode(k).alias("m")).select("m.before", "m.value", F.lit(k).alias("kind")) for k in KINDS]
    graph = reduce(DataFrame.unionAll, seeds).unionAll(unknown.select("before", "value", F.lit(None).cast("string")))
    news = unknown.join(context_patterns(graph), "before").where(_fits_its_kind())
    order = F.struct(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("o"), "kind", "start", "end")
    news = news.groupBy("row").agg(F.sort_array(F.collect_set(order)).alias("more"))
    news = news.select("row", F.transform("more", lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("more"))
    joined = found.join(news, "row", "left")
    return joined.select("doc_id", base.alias("base"), F.coalesce("more", F.array().cast("array<struct<kind string, start int, end int>>")).alias("more"))


def _span(kind: str):
    return lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
