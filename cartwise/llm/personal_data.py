"""Personal data: candidate spans scored by gradient-boosted trees, in SQL expressions only.

Patterns with high recall propose spans that may overlap. Spans of the strict patterns that
pass the exact check of their kind always count. All others, among them those of the wider
patterns, are scored by boosted trees from their format and context, and count from the
threshold of their kind on.

The trees learn from invented lines (``cartwise.llm.planted``) with personal data, or with
something that looks like it, in many formats and contexts; so a label says what was planted,
not whether a check holds. Each kind's threshold is set on lines that the trees have not seen.
The fitted trees become one SQL expression, so that scoring, like all else here, runs inside
each row without a shuffle.

Positions are in characters (code points), ends exclusive.

Defined results: a null or blank text has no spans; rows with null or repeated ``doc_id`` are
searched like any other; an empty table gives no rows.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.planted import planted_lines

# Each run of characters is tried once, from its start or from the end of the last match.
GENERATORS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?i)(?:token|secret|passw(?:or)?d|passphrase|pwd|api[ _-]?key|"
              r"(?:access|private|auth)[_-]?key)[\"']?\s{0,3}(?:=>|:=|[=:])\s{0,3}"
              r"(?:\"[^\"\r\n]{8,}+\"|'[^'\r\n]{8,}+'|[^\s\"'<>,;]{8,}+)",
}
KINDS = list(GENERATORS)
# Other ways to write the same kinds; only the trees decide on these.
WIDER = {
    "email": r"(?i)(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+ ?(?:@|[\[({] ?at ?[\])}]) ?[\p{L}0-9-]++"
             r"(?: ?(?:\.|[\[({] ?dot ?[\])}]) ?[\p{L}0-9-]++)+",
    "ip": r"(?<![0-9A-Za-z:.])[0-9A-Fa-f]{0,4}+:[0-9A-Fa-f:]{2,38}+(?![0-9A-Za-z])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ./_\u00A0\u2009-]{1,3}[0-9]{3,6}){2,4}+(?![0-9])",
    "phone": r"(?<![A-Za-z0-9.+(])\+?\(?[0-9](?:[ ./()\u00A0-]{0,3}[0-9]){6,14}+(?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9_-])(?:sk-[A-Za-z0-9_-]{20,}+|[sr]k_(?:live|test)_[A-Za-z0-9]{16,}+|"
              r"A[KS]IA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{30,}+|github_pat_[A-Za-z0-9_]{22,}+|"
              r"xox[abprs]-[A-Za-z0-9-]{10,}+|AIza[A-Za-z0-9_-]{35}|"
              r"eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+|"
              r"[Bb]earer [A-Za-z0-9._~+/=-]{16,}+)",
}
# Starts of keys that the wider pattern of secrets knows.
KEY_STARTS = ("sk-", "sk_", "rk_", "AKIA", "ASIA", "ghp_", "gho_", "ghu_", "ghs_", "ghr_",
              "github_pat_", "xox", "AIza", "eyJ", "earer ")
# Shortest and longest number of digits.
CARD_DIGITS = (12, 19)
PHONE_DIGITS = (9, 15)
CONTEXT = 24
# Share of personal data that a kind's spans must reach from its threshold on.
PRECISION = 0.98


def running_totals(numbers: Column, block: int = 256) -> Column:
    """Sums of an array up to each of its entries, in blocks so that long arrays stay cheap."""
    def totals(part: Column, first: Column) -> Column:
        start = F.struct(first.cast("long").alias("total"),
                         F.array().cast("array<bigint>").alias("sums"))
        return F.aggregate(part, start, lambda state, x: F.struct(
            (state.total + x).alias("total"),
            F.concat(state.sums, F.array(state.total + x)).alias("sums")), lambda s: s.sums)

    last = F.floor((F.greatest(F.size(numbers), F.lit(1)) - 1) / block).cast("int")
    parts = F.transform(F.sequence(F.lit(0), last),
                        lambda i: F.slice(numbers, i * block + 1, F.lit(block)))
    sums = F.transform(parts, lambda p: F.aggregate(p, F.lit(0).cast("long"), lambda a, x: a + x))
    before = F.concat(F.array(F.lit(0).cast("long")), totals(sums, F.lit(0)))
    return F.flatten(F.zip_with(parts, F.slice(before, F.lit(1), F.size(parts)), totals))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.aggregate(places, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def is_valid(kind: Column, value: Column) -> Column:
    """The exact check of each kind."""
    digits = _digits(value)
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", F.forall(parts, lambda p: (F.length(p) <= 3)
                                     & (F.lpad(p, 3, "0") <= "255")))
        .when(kind == "card", F.length(digits).between(*CARD_DIGITS) & passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(*PHONE_DIGITS))
        .otherwise(value.rlike("[0-9]") & value.rlike("[\"'][^\"'\\s]*[a-zA-Z][^\"'\\s]*[\"']$"))
    )


def features(kind: Column, value: Column, before: Column, after: Column) -> Column:
    """Format and context of a span as an array of doubles."""
    digits = _digits(value)
    groups = F.transform(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)), F.length)
    # What a secret's name is set to.
    given = F.regexp_replace(value, r"^[A-Za-z _-]+[\"']?\s*(=>|:=|[=:])\s*", "")
    return F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in (
        *(kind == name for name in KINDS),
        F.length(value), F.length(digits), F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        F.length(F.regexp_replace(value, r"[^ ().-]", "")),
        (kind == "card") & F.length(digits).between(*CARD_DIGITS) & passes_luhn(digits),
        F.size(groups), F.array_max(groups), F.array_min(groups), F.try_element_at(groups, F.lit(-1)),
        value.rlike(r"^((1[-. ])?\(?[0-9]{3}\)?[-. ]{1,2}[0-9]{3}[-. ][0-9]{4}"
                    r"|\(?0[0-9]{1,4}\)?[ /-]{1,3}[0-9]{2,8}([ -][0-9]{2,8}){0,3})$"),
        value.rlike(r"^(\+|00|\()"), value.rlike("^0[1-9]"),
        value.rlike(r"(^|[^0-9])(19|20)[0-9]{2}[-./ ]?[01][0-9][-./ ]?[0-3][0-9]"),
        value.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"),
        value.rlike(r"(?i)^(([0-9a-f]{1,4}:){7}[0-9a-f]{1,4}"
                    r"|(?=.*[0-9])(?!.*::.*::)([0-9a-f]{1,4}:)+(:[0-9a-f]{1,4})+)$"),
        value.rlike(r"(?i)(\.|dot ?[\])}] ?)(com|org|net|edu|gov|info|io|eu|uk|us|de|fr|es|it|ch|at)$"),
        given.rlike("^[\"']"), given.rlike("[0-9]"), given.rlike("[a-z]") & given.rlike("[A-Z]"),
        given.rlike(r"\s"), given.rlike(r"[()\[\]{}<>]|^\$|^[A-Za-z_]+\.[A-Za-z_.]+$"),
        given.rlike(r"[!#%&*+/=@^~_-]"), F.length(given), value.rlike(r"^[A-Za-z _-]+[\"']?="),
        given.rlike(r"(?i)your|example|change.?me|placeholder|xxxx|\*\*\*|required|optional|none|null"),
        before.rlike(r"[A-Za-z0-9]$"), before.rlike(r"[=:#]\s*[\"']?$"), after.rlike(r"^[A-Za-z0-9]"),
        before.rlike(r"(?i)(phone|tel|tel[eé]fono?|telefon|call|fax|mobile|m[oó]vil|handy|cell|"
                     r"whatsapp|appele[rz]|llam\p{L}+|anruf\p{L}*|rufen|contact)\b.{0,12}$"),
        before.rlike(r"(?i)(order|invoice|isbn|id|no|nr|serial|ref|version|part|article|total|sum)"
                     r"\b.{0,6}$"),
    )])


def may_hold(text: Column, kind: str, strict: bool) -> Column:
    """Whether a text has what every match of a pattern needs; much cheaper than the pattern."""
    if kind == "email":
        return text.contains("@") if strict else \
            text.contains("@") | text.rlike(r"[\[({] ?(?i:at) ?[\])}]")
    if kind == "secret":
        return text.rlike(r"[=:](?<=(?i:token|secret|passwd|password|passphrase|pwd|key)[\"']?\s{0,3}[=:])") \
            if strict else reduce(lambda a, b: a | b, map(text.contains, KEY_STARTS))
    if strict:
        return F.lit(True)
    return text.rlike({"ip": ":[0-9A-Fa-f:]{2}", "card": "[0-9]{4}[ ./_\u00A0\u2009-]{1,3}[0-9]{3}",
                       "phone": "[0-9](?:[ ./()\u00A0-]{0,3}[0-9]){6}"}[kind])


def candidates(text: Column) -> Column:
    """All proposed spans of a text: kind, start, end, valid and features."""
    def of(kind: str, pattern: str, strict: bool) -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        gaps = F.split(text, pattern, -1)
        lengths = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)),
                             lambda value, gap: F.length(value) + F.length(gap))
        spans = F.transform(F.arrays_zip(
            found.alias("value"), running_totals(lengths).alias("end"),
            F.slice(gaps, F.lit(1), F.size(found)).alias("before"),
            F.slice(gaps, F.lit(2), F.size(found)).alias("after")), lambda s: F.struct(
                F.lit(kind).alias("kind"), (s.end - F.length(s.value)).alias("start"),
                s.end.alias("end"),
                (is_valid(F.lit(kind), s.value) if strict else F.lit(False)).alias("valid"),
                s.value.alias("value"), F.right(s.before, F.lit(CONTEXT)).alias("before"),
                F.left(s.after, F.lit(CONTEXT)).alias("after")))
        # Nearly all texts have no span of a kind, and need not be split then.
        return F.when(may_hold(text, kind, strict) & text.rlike(pattern), spans)

    return F.concat(*[F.coalesce(of(kind, patterns[kind], patterns is GENERATORS), F.array().cast(
        "array<struct<kind:string,start:bigint,end:bigint,valid:boolean,value:string,"
        "before:string,after:string>>")) for patterns in (GENERATORS, WIDER) for kind in KINDS])


def fit_trees(spark: SparkSession) -> tuple[list[tuple[float, str]], dict[str, float]]:
    """Fit boosted trees on planted spans: weights and rules, and each kind's threshold."""
    lines = spark.createDataFrame(planted_lines(), "text string, planted string, held_out boolean")
    rows = lines.select("planted", "held_out", F.explode(candidates(F.col("text"))).alias("s")) \
        .where("not s.valid").select(
            "held_out", "s.kind", F.col("s.kind").eqNullSafe(F.col("planted")).cast("double").alias("label"),
            features(*(F.col(f"s.{c}") for c in ("kind", "value", "before", "after"))).alias("values")) \
        .coalesce(1).withColumn("features", array_to_vector("values")).cache()
    try:
        model = GBTClassifier(maxIter=8, maxDepth=5, seed=1, maxMemoryInMB=64) \
            .fit(rows.where("not held_out"))
        trees = [(float(weight), tree.toDebugString)
                 for weight, tree in zip(model.treeWeights, model.trees)]
        unseen = rows.where("held_out") \
            .select("kind", "label", probability(trees, F.col("values")).alias("score")).collect()
    finally:
        rows.unpersist()
    return trees, {kind: lowest_threshold([(r.score, r.label) for r in unseen if r.kind == kind])
                   for kind in KINDS}


def lowest_threshold(scored: list[tuple[float, float]], precision: float = PRECISION) -> float:
    """Lowest score from which on at least a share of ``precision`` has label 1; 2 if none."""
    lowest, right = 2.0, 0.0
    scored = sorted(scored, reverse=True)
    for i, (score, label) in enumerate(scored):
        right += label
        last = i + 1 == len(scored) or scored[i + 1][0] < score
        if last and right >= precision * (i + 1):
            lowest = max(score, 0.5)
    return lowest


def tree_value(rules: str, values: Column) -> Column:
    """A printed regression tree as an expression over an array of features."""
    lines = [line.strip() for line in rules.splitlines() if re.match(r"\s*(If|Else|Predict)", line)]

    def node() -> Column:
        line = lines.pop(0)
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]))
        index, bound = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        lines.pop(0)  # the matching Else
        return F.when(values[int(index)] <= float(bound), low).otherwise(node())

    return node()


def probability(trees: list[tuple[float, str]], values: Column) -> Column:
    """Score of a span between 0 and 1: the logistic function of the trees' sum."""
    total = reduce(lambda a, b: a + b, [F.lit(w) * tree_value(r, values) for w, r in trees],
                   F.lit(0.0))
    return 1 / (1 + F.exp(-2 * total))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to ``docs``: kind, start, end, and whether the exact check holds.

    Ordered by start, at the same start by the order of KINDS.
    All columns of ``docs`` stay.
    """
    docs = docs.select(*[c for c in docs.columns if c != "spans"]) \
        .withColumn("text", F.col("text").cast("string"))
    trees, thresholds = fit_trees(docs.sparkSession)

    def by_kind(values: list) -> Column:
        return F.map_from_arrays(F.array(*map(F.lit, KINDS)), F.array(*map(F.lit, values)))

    least, rank = by_kind([thresholds[kind] for kind in KINDS]), by_kind(list(range(len(KINDS))))

    def counts(span: Column) -> Column:
        score = F.element_at(F.transform(
            F.array(features(span.kind, span.value, span.before, span.after)),
            lambda values: probability(trees, values)), 1)
        return span.valid | (score >= least[span.kind])

    found = F.array_sort(F.transform(
        F.filter(candidates(F.coalesce("text", F.lit(""))), counts), lambda s: F.struct(
            s.start.alias("start"), (~s.valid).alias("unchecked"), rank[s.kind].alias("rank"),
            s.end.alias("end"), s.kind.alias("kind"), s.valid.alias("valid"))))
    # An unchecked span inside the one before it adds nothing; at one start, checked ones lead.
    kept = F.element_at(F.transform(F.array(found), lambda spans: F.filter(
        spans, lambda s, i: s.valid | (i == 0) | (F.get(spans, i - 1).end < s.end))), 1)
    return docs.withColumn("spans", F.array_sort(F.transform(kept, lambda s: F.struct(
        s.start.alias("start"), s["rank"].alias("rank"), s.end.alias("end"),
        s.kind.alias("kind"), s.valid.alias("valid")))))


def redact(docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` of each text by their kind in brackets, and drop the column.

    Of overlapping spans the first names the kind, and the text up to the last end goes.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast("array<string>").alias("parts"))
    text = F.col("text")
    rest = F.aggregate("spans", start, lambda state, s: F.struct(
        F.greatest(state.at, s.end).alias("at"),
        F.when(s.start >= state.at, F.concat(state.parts, F.array(
            F.substring(text, (state.at + 1).cast("int"), (s.start - state.at).cast("int")),
            F.concat(F.lit("["), s.kind, F.lit("]"))))).otherwise(state.parts).alias("parts")),
        lambda state: F.concat(F.array_join(state.parts, ""), F.substring(
            text, (state.at + 1).cast("int"), F.length(text))))
    return docs.withColumn("text", F.when(F.size("spans") > 0, rest).otherwise(text)).drop("spans")
