"""Personal data in texts: fixed rules, and boosted trees that judge further candidates. Spark expressions only.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers. Beside them, two generous generators
propose every number and every long mixed string of letters and digits. Boosted trees rate these by
their form and by what stands before them, and a threshold calibrated for each generator selects.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.scratch import saved

PRECISION = 0.9  # least share of right candidates among those selected while calibrating

# What each kind looks like. Starts are tied to the start of a run or the end of the last match, and
# runs are possessive, so that a text takes linear time whatever it holds.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GENERATORS = {
    "number": r"(?<![0-9A-Za-z])[0-9]++(?:[ .()-]{1,2}[0-9]++)*+(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+",
}
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"
_IP = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"
# Credentials by the name before them, and cloud access keys by their fixed start.
_NAMED = r"""(?i)(?:token|secret|password|passwd|api[_-]?key)["']?\s?[=:]\s?["']?$"""
_ACCESS_KEY = r"^AKIA[0-9A-Z]{16}$"
_CONTEXT = 24  # characters before a candidate that are looked at
_GROUP = 500  # matches whose places are found together
_BINS = 32  # parts into which the values of a feature are cut at most, for trees to split between them

_SPAN = "struct<start:int,end:int,value:string,before:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _parts(text: Column, pattern: str) -> Column:
    """The text cut at its matches, from left to right: (gap before a match, value of the match); the last value is null."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))


def _before(part: Column) -> Column:
    return F.right(part["gap"], F.lit(_CONTEXT)).alias("before")


def _matches(text: Column, pattern: str) -> Column:
    """All matches with code point offsets, which the lengths of gaps and matches give.

    Arrays that grow by one are copied each time, so matches are placed in groups of
    `_GROUP`, then the groups: a text with very many matches stays cheap.
    """
    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), _before(part))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), done["spans"]).otherwise(
            F.concat(done["spans"], F.array(span).cast(f"array<{_SPAN}>"))).alias("spans"))

    def join(done: Column, group: Column) -> Column:
        moved = F.transform(group["spans"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["value"].alias("value"), s["before"].alias("before")))
        return F.struct((done["at"] + group["at"]).alias("at"), F.concat(done["groups"], F.array(moved)).alias("groups"))

    def placed(parts: Column) -> Column:
        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
        groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / _GROUP).cast("int")), lambda k: F.aggregate(
            F.slice(parts, k * _GROUP + 1, _GROUP), none, add))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("groups"))
        return F.aggregate(groups, start, join, lambda done: F.flatten(done["groups"]))

    return F.transform(F.array(_parts(text, pattern)), placed)[0]  # so that the text is searched once


def _valid(kind: str, value: Column) -> Column:
    """The check that a match of a base kind must pass."""
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(_IP)
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _may_hold(text: Column, kind: str) -> Column:
    """Whether a text has the sign that every match of a kind needs; others aren't searched."""
    return {"email": text.contains("@"), "phone": text.contains("+")}.get(kind, text.rlike("[0-9]"))


def _kind_spans(text: Column, kind: str) -> Column:
    """Valid spans of a base kind, or all candidates of a generator."""
    spans = _matches(text, (BASE | GENERATORS)[kind])
    if kind in BASE:
        spans = F.filter(spans, lambda s: _valid(kind, s["value"]))
    return F.when(_may_hold(text, kind), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _features(c: Column) -> list[Column]:
    """Form and context of a candidate, as numbers."""
    value, before = c["value"], c["before"]
    count = lambda pattern: F.length(F.regexp_replace(value, pattern, ""))
    return [x.cast("double") for x in (
        F.length(value), count("[^0-9]"), count("[^a-z]"), count("[^A-Z]"), count("[0-9A-Za-z]"),
        F.length(F.regexp_extract(value, "^[0-9]*", 0)), value.rlike("^[0-9a-f]+$"),
        before.rlike(r"[+]\s?$"), before.rlike(r"""[=:"']\s?$"""), before.rlike(r"(?i)(?:version|section|page|no\.?|v)\s?$"))]


@dataclass
class Judge:
    """Boosted trees as (weight, nested splits), and the least score that selects a candidate of each generator."""

    trees: list[tuple[float, tuple | float]]
    thresholds: dict[str, float]

    def score(self, features: Column) -> Column:
        """Probability that a candidate with the array `features` is personal."""
        def value(node: tuple | float) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, split, low, high = node
            return F.when(features[feature] <= split, value(low)).otherwise(value(high))

        total = sum((F.lit(weight) * value(tree) for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * total))


def _splits(rows: DataFrame) -> list[tuple[int, float]]:
    """(feature, place) of all places where trees may split: between any two values of a feature, or where `_BINS` about equal parts of all `rows` end."""
    values = rows.select("weight", F.posexplode("x").alias("feature", "value")).groupBy("feature", "value").agg(F.sum("weight").alias("n"))
    each = Window.partitionBy("feature")
    upto, following = F.sum("n").over(each.orderBy("value")), F.lead("value").over(each.orderBy("value"))
    part = lambda n: F.floor(n * _BINS / F.sum("n").over(each))
    placed = values.select("feature", ((F.col("value") + following) / 2).alias("place"), (F.count(F.lit(1)).over(each) <= _BINS).alias("few"),
                           (part(upto) > part(upto - F.col("n"))).alias("ends_part"))
    return sorted((r.feature, r.place) for r in placed.where("(few or ends_part) and place is not null").collect())


def _read_trees(description: str, splits: list[tuple[int, float]]) -> list[tuple[float, tuple | float]]:
    """Trees from the description that Spark gives of a boosted model, whose features tell for each of `splits` whether a value lies above it."""
    def node(lines: Iterator[str]) -> tuple | float:
        line = next(lines)
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        split, above = re.match(r"If \(feature (\d+) in \{([01])\.0\}\)", line).groups()
        first = node(lines)
        next(lines)  # the matching Else
        second = node(lines)
        return *splits[int(split)], *((second, first) if above == "1" else (first, second))

    lines = iter([line.strip() for line in description.splitlines()[1:] if line.strip()])
    return [(float(line.split("weight ")[1].rstrip("):")), node(lines)) for line in lines]


def fit(docs: DataFrame, text_col: str = "text", precision: float = PRECISION) -> Judge:
    """Learn which candidates are personal from all texts, each different one once.

    No one has to label anything: candidates are right where a rule confirms them (a valid address or number, a
    string that is named as a credential), and wrong elsewhere. The trees see none of these
    rules, only form and context, so they also find what the rules narrowly miss. Half of the candidates fit the
    trees, the other half sets the thresholds. Without right and wrong examples nothing is selected.
    """
    text = F.col("text")
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = texts.select("text", F.concat(*[_kind_spans(text, kind) for kind in BASE]).alias("sure"))

    def example(kind: str, c: Column) -> Column:
        right = _overlaps(F.col("sure"), c)
        if kind == "secret":
            right = right | c["before"].rlike(_NAMED) | c["value"].rlike(_ACCESS_KEY)
        return F.struct(F.lit(kind).alias("kind"), right.cast("double").alias("label"), F.array(*_features(c)).alias("x"),
                        (F.pmod(F.xxhash64(c["value"]), F.lit(2)) == 0).alias("fits"))

    # Candidates are judged inside their text's row, so that each becomes a small row of its own. Copies of a text count
    # once, and candidates of the same form become one row with their number as its weight.
    examples = F.concat(*[F.transform(_kind_spans(text, kind), lambda c: example(kind, c)) for kind in GENERATORS])
    once = found.select(F.xxhash64("text").alias("id"), F.posexplode(examples).alias("place", "e")).select("id", "place", "e.*").distinct()
    rows = saved(once.groupBy("kind", "label", "x", "fits").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    fitted = rows.where("fits")
    if len(fitted.select("label").distinct().take(2)) < 2:
        return Judge([], {})
    # For numbers, Spark would choose the places to split from some 10,000 rows; yes-or-no features leave it nothing to choose.
    splits = _splits(fitted) or [(0, float("inf"))]
    above = array_to_vector(F.array(*[(F.col("x")[feature] > value).cast("double") for feature, value in splits]))
    yes_or_no = {"ml_attr": {"attrs": {"binary": [{"idx": i} for i in range(len(splits))]}, "num_attrs": len(splits)}}
    model = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=7, weightCol="weight").fit(
        fitted.select("label", "weight", above.alias("features")).withMetadata("features", yes_or_no))
    judge = Judge(_read_trees(model.toDebugString, splits), {})
    steps = (rows.where("not fits").groupBy("kind", F.floor(judge.score(F.col("x")) * 100).alias("percent"))
             .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).collect())
    for kind in GENERATORS:
        right = n = 0
        for step in sorted((s for s in steps if s.kind == kind and s.percent >= 50), key=lambda s: -s.percent):
            right, n = right + step.right, n + step.n
            if right >= precision * n:
                judge.thresholds[kind] = step.percent / 100
    return judge


def _overlaps(spans: Column, span: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def _named(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _selected(text: Column, judge: Judge, base: Column) -> list[Column]:
    """For each generator, the selected candidates that touch none of `base`."""
    out = [F.array().cast("array<struct<kind:string,start:int,end:int>>")]
    for kind, least in judge.thresholds.items():
        rated = F.transform(_kind_spans(text, kind), lambda c: F.struct(
            c["start"].alias("start"), c["end"].alias("end"), F.array(*_features(c)).alias("x")))
        out.append(_named(kind, F.filter(rated, lambda c: (judge.score(c["x"]) >= least) & ~_overlaps(base, c))))
    return out


def find_personal_data(docs: DataFrame, judge: Judge, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(`id_col`, base, more) for each document: arrays of (kind, start, end), by kind in the order of `BASE` and `GENERATORS`, then start.

    `base` holds what the rules find and `more` the selected candidates that touch none of it. Offsets count code
    points and ends are exclusive. A null text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.col(id_col), F.col(text_col).alias("text")).select(
        id_col, "text", F.concat(*[_named(kind, _kind_spans(text, kind)) for kind in BASE]).alias("base"))
    return found.select(id_col, "base", F.concat(*_selected(text, judge, F.col("base"))).alias("more"))


def _longer(text: Column, judge: Judge, base: Column) -> list[Column]:
    """Numbers, and selected keys, of which a span of `base` is only a piece: letters or digits go on right beside it."""
    def cut(c: Column) -> Column:
        def goes_on(s: Column) -> Column:
            first, last = s["start"] - c["start"], s["end"] - c["start"]
            ahead = F.when(first > 0, F.substring(c["value"], F.lit(1), first)).otherwise("")
            return ahead.rlike(r"[A-Za-z0-9]\.?$") | F.substring(c["value"], last + 1, F.lit(2)).rlike(r"^\.?[A-Za-z0-9]")
        return F.exists(base, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]) & goes_on(s))

    out = [_named("number", F.filter(_kind_spans(text, "number"), cut))]
    if "secret" in judge.thresholds:
        out.append(_named("secret", F.filter(_kind_spans(text, "secret"), lambda c: cut(c) & (
            judge.score(F.array(*_features(c))) >= judge.thresholds["secret"]))))
    return out


def _replaced(text: Column, spans: Column) -> Column:
    """`text` with its `spans` replaced in one go. Those that overlap become one, named after the first and longest of them."""
    head = "struct<after:int,start:int,kind:string>"  # a merged span, and where the one before it ended

    def add(done: Column, s: Column) -> Column:
        found = F.struct(done["reach"].alias("after"), s["start"].alias("start"), s["kind"].alias("kind"))
        return F.struct(F.greatest(done["reach"], -s["back"]).alias("reach"), F.when(s["start"] < done["reach"], done["heads"]).otherwise(
            F.concat(done["heads"], F.array(found).cast(f"array<{head}>"))).alias("heads"))

    def merged(spans: Column) -> Column:
        def group(done: Column, k: Column) -> Column:
            none = F.struct(done["reach"].alias("reach"), F.array().cast(f"array<{head}>").alias("heads"))
            return _let(F.aggregate(F.slice(spans, k * _GROUP + 1, _GROUP), none, add), lambda g: F.struct(
                g["reach"].alias("reach"), F.concat(done["groups"], F.array(g["heads"])).alias("groups")))

        start = F.struct(F.lit(0).alias("reach"), F.array().cast(f"array<array<{head}>>").alias("groups"))
        return F.aggregate(F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / _GROUP).cast("int")), start, group)

    def written(found: Column) -> Column:  # from single characters, as each cut of a long text would read it from its start
        chars = found["chars"]
        pieces = F.transform(F.flatten(found["merged"]["groups"]), lambda h: F.concat(
            F.array_join(F.slice(chars, h["after"] + 1, h["start"] - h["after"]), ""), F.lit("["), F.upper(h["kind"]), F.lit("]")))
        rest = F.slice(chars, found["merged"]["reach"] + 1, F.size(chars))
        return F.concat(F.array_join(pieces, ""), F.array_join(rest, ""))

    order = {kind: k for k, kind in enumerate(BASE | GENERATORS)}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    placed = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("back"), rank[s["kind"]].alias("rank"), s["kind"].alias("kind"))))
    return _let(placed, lambda p: F.when(F.size(p) == 0, text).otherwise(
        _let(F.struct(F.split(text, "").alias("chars"), _let(p, merged).alias("merged")), written)))


def redact(docs: DataFrame, judge: Judge, text_col: str = "text") -> DataFrame:
    """`docs` with all personal data in `text_col` replaced by its kind, as in `[EMAIL]`; other texts stay as they are.

    All kinds are found in the text as it was, so none cuts another in two. Then numbers and keys that stood beside
    what a rule found are judged on their own.
    """
    text = F.col(text_col)
    base = F.concat(*[_named(kind, _kind_spans(text, kind)) for kind in BASE])
    longer = lambda b: F.when(F.size(b) > 0, F.concat(*_longer(text, judge, b))).otherwise(F.array())
    docs = docs.withColumn(text_col, _let(base, lambda b: _replaced(text, F.concat(b, *_selected(text, judge, b), longer(b)))))
    beside = text.rlike(rf"\[(?:{'|'.join(BASE).upper()})\]")
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return docs.withColumn(text_col, F.when(beside, _replaced(text, F.concat(*_selected(text, judge, none)))).otherwise(text))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of each base kind, a digest of the base spans and a list of all spans, written kind:start:end."""
    found = find_personal_data(docs, fit(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in BASE], F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        written(F.concat("base", "more")).alias("spans"))
