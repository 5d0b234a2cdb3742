"""Finding personal data: generous generators propose spans, boosted trees choose among them.

All patterns need a digit or an ``@``. So one pass cuts each text into pieces: stretches of
words with such a character, and what lies between. The patterns then only see the stretches.

Mail and IP addresses, card numbers that pass the Luhn check and international phone numbers are
spans by rule. Two more generators propose every long number and every long code (keys, tokens), also
where these overlap. Gradient-boosted trees score the proposals by their format and the words around
them. They learn from proposals that a rule decides: a number that ends a valid card or phone number, a
code introduced as a secret, against the others. What the rules go by (a leading ``+``, the Luhn check, the
word for a secret) is no feature, so the trees also find what these miss, such as phone numbers without a
``+``. A number that is called a phone or card number but breaks the rules is undecided and teaches nothing.
For each kind, the lowest score at which proposals set aside are right often enough is the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.expressions import let
from cardflow.sources.workspace import checkpoint_root, written

_SPACE, _WORD = r"\x20\x09-\x0D", r"[^\x20\x09-\x0D]"
_TELLING = rf"[^{_SPACE}0-9@]*+[0-9@]{_WORD}*+"
#: Words with a digit or an @, and further ones after spaces or lone brackets, dots and hyphens.
STRETCH = rf"(?<!{_WORD}){_TELLING}(?:\x20++(?:[().-]++\x20++)*+{_TELLING})*+"
_MARK, _OTHER = "\x01", "\x02"

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "number": r"(?<![0-9])[0-9]++(?:[ ().-]{1,2}[0-9]++)*+",
    "code": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+",
}
BY_RULE = ("email", "ip", "card", "phone")
NAMED = r"(?i)(?:card|phone|tel|call|fax|mobile|account|iban|ssn)\W*$"
SECRET = r"(?i)(?:token|secret|password|passwd|pwd|api.?key|key|auth)[\"' ]*[=:][\"' ]*$"
FEATURES = ("size", "digits", "capitals", "letters", "hex", "groups", "led", "quoted", "named", "assigned", "joined")


def _pieces(text: Column, pattern: Column) -> Column:
    """(gap, found, before, after) for each match of ``pattern``: characters since the last match, and its surroundings."""
    parts = F.split(F.regexp_replace(text, pattern, F.lit(f"{_MARK}$0{_MARK}")), _MARK)
    return let(parts, lambda p: F.transform(
        F.filter(F.sequence(F.lit(1), F.size(p)), lambda i: (i % 2 == 1) & (i < F.size(p))),
        lambda i: F.struct(F.length(F.get(p, i - 1)).alias("gap"), F.get(p, i).alias("found"),
                           F.right(F.get(p, i - 1), F.lit(24)).alias("before"), F.left(F.get(p, i + 1), F.lit(8)).alias("after"))))


def _starts(rows: DataFrame, *within: str) -> DataFrame:
    """Adds ``at``, the number of characters before each match, to exploded pieces."""
    so_far = Window.partitionBy("doc", *within).orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("at", F.sum(F.col("gap") + F.length("found")).over(so_far) - F.length("found"))


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    values = F.transform(F.sequence(F.lit(0), F.length(digits) - 1), value)
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def candidates(docs: DataFrame) -> DataFrame:
    """(doc, kind, start, end, found, before, after, valid): all proposed spans, in characters of the text.

    ``docs`` has (doc, text). ``valid`` says that a rule accepts the span. Proposals of the other two
    generators are kept from 7 digits (numbers) or with digits and letters (codes).
    """
    text = F.translate("text", _MARK, _OTHER)
    stretches = _starts(docs.where(F.col("text").rlike("[0-9@]")).select(
        "doc", F.posexplode(_pieces(text, F.lit(STRETCH))).alias("nth", "piece")).select("doc", "nth", "piece.*"))
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(p).alias("pattern")) for k, p in PATTERNS.items()])
    rows = (stretches.select("doc", F.col("at").alias("stretch"), F.col("found").alias("text"), F.col("before").alias("ahead"),
                             F.col("after").alias("behind"), F.inline(kinds))
            .select("doc", "stretch", "kind", "text", "ahead", "behind", F.posexplode(_pieces(F.col("text"), F.col("pattern"))).alias("nth", "piece"))
            .select("doc", "stretch", "kind", "ahead", "behind", "nth", "piece.*"))
    found = _starts(rows, "stretch", "kind")
    digits = F.regexp_replace("found", "[^0-9]", "")
    n, kind = F.length(digits), F.col("kind")
    parts = F.transform(F.split("found", r"\."), lambda x: F.ltrim(x, F.lit("0")))
    valid = (F.when(kind == "email", True)
             .when(kind == "ip", F.forall(parts, lambda x: (F.length(x) < 3) | (F.length(x) == 3) & (x <= "255")))
             .when(kind == "card", _luhn(digits)).when(kind == "phone", n.between(9, 15)).otherwise(False))
    proposed = (kind == "number") & n.between(7, 19) | (kind == "code") & F.col("found").rlike("[0-9]") & F.col("found").rlike("[A-Za-z]")
    start = (F.col("stretch") + F.col("at")).cast("long")
    before = F.right(F.concat("ahead", "before"), F.lit(24))
    return found.select("doc", "kind", start.alias("start"), (start + F.length("found")).alias("end"), "found", before.alias("before"),
                        F.left(F.concat("after", "behind"), F.lit(8)).alias("after"), valid.alias("valid")).where(
        F.col("valid") | proposed)


def with_features(spans: DataFrame) -> DataFrame:
    """``spans`` with the format and context features of each."""
    found, before = F.col("found"), F.col("before")

    def count(inside: str) -> Column:
        return F.length(F.regexp_replace(found, f"[^{inside}]", ""))

    features = {
        "size": F.length(found), "digits": count("0-9"), "capitals": count("A-Z"), "letters": count("A-Za-z"), "hex": count("0-9a-fA-F"),
        "groups": F.size(F.split(found, "[^A-Za-z0-9]+")), "led": found.startswith("0"),
        "quoted": before.rlike("[\"']$"), "named": before.rlike(NAMED), "assigned": before.rlike("[=:][\"' ]*$"), "joined": F.col("after").rlike("^[A-Za-z0-9]")}
    return spans.withColumns({name: value.cast("double") for name, value in features.items()})


@dataclass(frozen=True)
class SpanModel:
    """Trees that score proposals, and for each kind the lowest score that is enough; without one, none is accepted."""

    trees: GBTClassificationModel | None = None
    thresholds: dict[str, float] = field(default_factory=dict)

    def scored(self, spans: DataFrame) -> DataFrame:
        if self.trees is None:
            return spans.withColumn("score", F.lit(0.0))
        return self.rated(with_features(spans)).select(*spans.columns, "score")

    def rated(self, rows: DataFrame) -> DataFrame:
        """``rows``, which have the features, with their ``score``."""
        assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
        return self.trees.transform(assembled).withColumn("score", vector_to_array("probability")[1])

    def accepted(self, spans: DataFrame) -> DataFrame:
        enough = F.lit(False)
        for kind, threshold in self.thresholds.items():
            enough = enough | (F.col("kind") == kind) & (F.col("score") >= threshold)
        return self.scored(spans).where(enough).drop("score")


def known_proposals(spans: DataFrame) -> DataFrame:
    """All proposals that a rule decides, counted in ``times`` by kind, features, ``label`` and ``aside``.

    A quarter of them, chosen by a hash, is set aside.
    """
    # A phone number's proposal starts after the +, but both end with the last digit.
    known = spans.where("kind IN ('card', 'phone') AND valid").select("doc", "end", F.lit("number").alias("kind")).distinct().withColumn("known", F.lit(1.0))
    label = F.when(F.col("kind") == "code", F.col("before").rlike(SECRET).cast("double")).otherwise(
        F.coalesce("known", F.when(~F.col("before").rlike(NAMED), 0.0)))
    decided = with_features(spans.where("NOT valid").join(known, ["doc", "end", "kind"], "left")).withColumn("label", label).where("label IS NOT NULL")
    aside = F.xxhash64("found", "before", "start") % 4 == 0
    return decided.groupBy("kind", *FEATURES, "label", aside.alias("aside")).agg(F.count(F.lit(1)).cast("double").alias("times"))


def learn_spans(spans: DataFrame, precision: float = 0.95) -> SpanModel:
    """Fit the trees to all proposals that a rule decides; the quarter set aside gives the thresholds.

    Proposals with the same features are one row that weighs as many.
    """
    checkpoint_root(spans.sparkSession)
    rows = written(known_proposals(spans), "known-proposals")
    train = rows.where("NOT aside")
    if train.select("label").distinct().count() < 2:
        return SpanModel()
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(train)
    trees = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, maxBins=16, seed=5, weightCol="times").fit(assembled)
    tried = SpanModel(trees).rated(rows.where("aside"))
    steps = tried.groupBy("kind", F.floor(F.col("score") * 100).alias("step")).agg(
        F.sum(F.col("label") * F.col("times")).alias("right"), F.sum("times").alias("all")).collect()
    thresholds, so_far = {}, {}
    for step in sorted(steps, key=lambda s: -s["step"]):
        right, total = so_far.get(step["kind"], (0, 0))
        right, total = so_far[step["kind"]] = right + step["right"], total + step["all"]
        if right >= precision * total:
            thresholds[step["kind"]] = step["step"] / 100
    return SpanModel(trees, thresholds)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, text) for every row of ``docs``; ``spans`` lists (start, kind, end) in order.

    Positions count characters, ``end`` is exclusive. Spans by rule are always listed; accepted proposals
    follow unless they lie within one of those. A null or empty text has none. Repeated rows stay
    repeated. Other columns of ``docs`` are ignored.
    """
    doc = F.struct(F.coalesce(F.col("doc_id"), F.lit(-1)).alias("id"), F.xxhash64("text").alias("code"))
    rows = docs.select("doc_id", "text", doc.alias("doc"))
    spans = written(candidates(rows.select("doc", "text").where("text != ''").dropDuplicates(["doc"])), "spans")
    model = learn_spans(spans)
    chosen = spans.where("valid").unionByName(model.accepted(spans.where("NOT valid")))
    reached = F.max(F.when(F.col("valid"), F.col("end"))).over(Window.partitionBy("doc").orderBy("start"))
    order = F.array_position(F.array(*[F.lit(k) for k in PATTERNS]), F.col("kind"))
    lists = (chosen.withColumn("reached", reached).where(F.col("valid") | F.col("reached").isNull() | (F.col("reached") < F.col("end")))
             .groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("spans")))
    listed = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return rows.join(lists, "doc", "left").select("doc_id", listed.alias("spans"), "text")
