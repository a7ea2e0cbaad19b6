"""Finds personal data in texts by labelers that vote, with reliabilities learned from their agreement.

Base rules mark e-mail addresses, IP addresses, payment cards and phone numbers. Looser patterns propose
more spans: numbers that the base rules read as one with their neighbours, addresses written out in
words, and names. Labelers judge every proposal by its format, its checksum, word lists and the text around
it; each votes for or against or abstains. Expectation-maximisation estimates how reliable each
labeler is, without any labelled text, and what each pattern of votes is worth. A logistic classifier
trained on that decides on the proposals. Texts are only touched by Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.session import reliable_checkpoint

#: Base rules in the order in which kinds are listed. A run of characters is tried from its start alone (or
#: from the end of the match before), so long runs without a match take time in proportion to their length.
BASE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*BASE_PATTERNS, "name"]
GIVEN_NAMES = ("Alexander|Andrea|Anna|Antonio|Carlos|Carmen|Charles|Christian|Claire|David|Elizabeth|Emma|François|George|"
               "Hannah|Hans|Isabel|James|Jean|Jennifer|John|José|Juan|Julia|Karen|Klaus|Laura|Linda|Lucas|Luis|Manuel|"
               "María|Marie|Martin|Mary|Michael|Miguel|Nicole|Patricia|Paul|Peter|Pierre|Richard|Robert|Sabine|Sarah|"
               "Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang")
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Señor|Señora|Sr|Sra|Madame|Mme|Monsieur"
#: Looser patterns. They are tried from upper-case letters, digits and signs alone, as most of a text is none of these.
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]{2,63}){1,4}",
    "card": r"(?<![0-9A-Za-z+])(?:[0-9]{4}[ -]?){3}[0-9]{1,7}(?![0-9A-Za-z])",
    "phone": r"\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9])",
    "name": (rf"(?=[A-Z])(?<![\p{{L}}0-9])(?:(?:{TITLES})\.? [A-ZÀ-Þ][a-zß-ÿ]{{2,30}}(?: [A-ZÀ-Þ][a-zß-ÿ]{{2,30}})?"
             rf"|(?:{GIVEN_NAMES}) [A-ZÀ-Þ][a-zß-ÿ]{{2,30}})(?![\p{{L}}0-9])"),
}
LAST_LABELS = "com|org|net|edu|gov|info|io|de|fr|es|it|uk|us|eu|ch|at|nl|be|pl|pt|br|mx|ca|au|jp|cn|in"
#: Words that announce personal data, and words that announce other numbers and names.
CUES = (r"(?i)\b(?:e-?mail|mail|write|contact|call|phone|tel|telephone|mobile|fax|card|visa|mastercard|payment|login|"
        r"address|name|signed|regards|dear|kontakt|telefon|karte|correo|teléfono|tarjeta|nombre|carte|nom)\b[^\p{L}]{0,12}$")
OTHER_CUES = r"(?i)\b(?:version|release|order|invoice|isbn|issn|article|section|token|key|hash|saint|street|fig|no)\b[^\p{L}]{0,12}$"
LABELERS = ["format", "checksum", "word list", "words before", "neighbours"]
#: Weight of the assumption, in spans, that a labeler is right four times out of five.
PRIOR_SPANS = 10.0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _checksum_holds(value: Column) -> Column:
    """Luhn's rule: from the right, every second digit doubled, all digits' sum is a multiple of ten."""
    digits = F.split(F.reverse(_digits(value)), "")
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.try_cast("int"))
                        .otherwise((2 * d.try_cast("int")) % 10 + F.floor(d.try_cast("int") / 5).cast("int")))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    """The checks of each kind beyond its pattern."""
    size = F.length(_digits(value))
    small = F.forall(F.split(value, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3)
    octets = F.forall(F.split(value, r"\."), lambda p: F.coalesce(F.right(p, F.lit(3)).try_cast("int"), F.lit(999)) <= 255)
    return (F.when(kind == "ip", small & octets)
            .when(kind == "card", F.when(size.between(12, 19), _checksum_holds(value)).otherwise(False))
            .when(kind == "phone", size.between(9, 15))
            .otherwise(True))


def _may_match(text: Column, kind: str, proposal: bool) -> Column:
    """A quick look for the signs without which a kind's pattern can't match."""
    if kind == "email":
        return F.contains(text, F.lit("at)")) | F.contains(text, F.lit("at]")) if proposal else F.contains(text, F.lit("@"))
    if kind == "phone":
        return F.contains(text, F.lit("+"))
    return F.lit(True) if kind == "name" else text.rlike("[0-9]")


def _places(text: Column, rule: str, pattern: str) -> Column:
    """The matches in column ``rule`` with the length and the ends of the text before each.

    The last element has no value; it holds what follows the last match.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.col(rule).alias("value"))
    return F.when(F.size(rule) > 0, F.transform(pieces, lambda m, i: F.struct(
        F.lit(rule).alias("rule"), i.alias("place"), F.length(m["before"]).alias("gap"), F.left(m["before"], F.lit(1)).alias("after"),
        F.right(m["before"], F.lit(32)).alias("before"), m["value"].alias("value"))))


def find_matches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every match of the base rules and proposals with its place; one row without a match for other documents.

    Stored, so that ``row`` tells repeated documents apart whatever is computed again later.
    """
    text = F.col("text")
    rules = {f"base {k}": (k, False, p) for k, p in BASE_PATTERNS.items()} | {f"more {k}": (k, True, p) for k, p in PROPOSALS.items()}
    none = F.array().cast("array<string>")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    matched = texts.select("*", *[F.when(_may_match(text, kind, more), F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(none).alias(rule)
                                  for rule, (kind, more, p) in rules.items()])
    places = F.flatten(F.array_compact(F.array(*[_places(text, rule, p) for rule, (_, _, p) in rules.items()])))
    found = reliable_checkpoint(matched.select("doc_id", "row", F.explode_outer(places).alias("m")).select("doc_id", "row", "m.*"))
    by_rule = Window.partitionBy("row", "rule").orderBy("place")
    return (found.withColumn("end", F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(by_rule))
            .withColumn("after", F.lead("after").over(by_rule))
            .where("value is not null or place is null")
            .withColumns({"start": F.col("end") - F.length("value"), "kind": F.substring("rule", 6, 9), "proposal": F.col("rule").startswith("more")})
            .withColumn("valid", F.coalesce(_valid(F.col("kind"), F.col("value")), F.lit(False))))


def _votes() -> list[Column]:
    """Vote of each labeler on a match: 1 for, 0 against, -1 for none."""
    kind, value = F.col("kind"), F.col("value")
    tight = (F.when(kind == "email", value.rlike(r"^[^.%+@-][^@]{0,63}@[A-Za-z0-9.-]+[A-Za-z]$|at"))
             .when(kind == "ip", value.rlike(r"^([1-9][0-9]{0,2}\.){1}([0-9]{1,3}\.){2}[0-9]{1,3}$"))
             .when(kind == "card", value.rlike(r"^([0-9]{13,16}|([0-9]{4}[ -]){3}[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})$"))
             .when(kind == "phone", value.rlike(r"^\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}$")))
    listed = (F.when(kind == "email", value.rlike(rf"(?i)(?:{LAST_LABELS})$"))
              .when(kind == "ip", ~value.rlike(r"^(0|127|255)\."))
              .when(kind == "card", value.rlike("^[3-6]"))
              .when(kind == "name", value.rlike(rf"\b(?:{GIVEN_NAMES})\b")))
    around = F.when(F.col("before").rlike(CUES), 1).when(F.col("before").rlike(OTHER_CUES), 0)
    glued = F.col("before").rlike(r'[\p{L}0-9_="#/.-]$') | F.coalesce(F.col("after").rlike(r'[\p{L}0-9_"/=-]'), F.lit(False))
    checked = F.when(kind.isin("ip", "card", "phone"), F.col("valid"))
    return [F.coalesce(v.cast("int"), F.lit(-1)) for v in (tight, checked, listed, around, ~glued)]


def estimate_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> tuple[dict[tuple[int, ...], float], list[tuple[float, float]]]:
    """Chance that each pattern of votes marks personal data, and each labeler's chance to be right on such and on other spans.

    Expectation-maximisation with labelers that err independently. It starts from, and leans towards, labelers
    that are right four times out of five, which settles which of the two classes is personal data.
    """
    right, share = [(0.8, 0.8)] * len(next(iter(patterns), ())), 0.5
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in patterns:
            odds = math.log(share / (1 - share))
            for vote, (found, spared) in zip(votes, right):
                if vote >= 0:
                    odds += math.log(found / (1 - spared)) if vote else math.log((1 - found) / spared)
            chance[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        total = sum(patterns.values())
        share = (1 + sum(n * chance[v] for v, n in patterns.items())) / (2 + total)
        right = []
        for k in range(len(next(iter(patterns), ()))):
            voted = {v: n for v, n in patterns.items() if v[k] >= 0}
            good, bad = (sum(n * p for v, n in voted.items() for p in [chance[v] if side else 1 - chance[v]]) for side in (1, 0))
            hit, miss = (sum(n * p for v, n in voted.items() if v[k] == side for p in [chance[v] if side else 1 - chance[v]]) for side in (1, 0))
            right.append(((hit + 0.8 * PRIOR_SPANS) / (good + PRIOR_SPANS), (miss + 0.8 * PRIOR_SPANS) / (bad + PRIOR_SPANS)))
    return chance, right


def _features(votes: str = "votes") -> Column:
    """What the classifier sees of a span: its kind and each vote, for and against apart."""
    one = [F.col("kind") == kind for kind in KINDS]
    for k in range(len(LABELERS)):
        one += [F.col(votes)[k] == 1, F.col(votes)[k] == 0]
    return F.array(*[c.cast("double") for c in one])


def train_span_classifier(judged: DataFrame) -> tuple[list[float], float] | None:
    """Weights and intercept of a logistic classifier of spans, or None without any span.

    Only the number of spans for each kind and pattern of votes goes to the driver, 3 ** 5 for each kind at most.
    """
    counts = judged.groupBy("kind", "votes").count().collect()
    if not counts:
        return None
    patterns: dict[tuple[int, ...], int] = {}
    for r in counts:
        patterns[tuple(r["votes"])] = patterns.get(tuple(r["votes"]), 0) + r["count"]
    chance, _ = estimate_reliability(patterns)
    rows = [(r["kind"], r["votes"], float(label), r["count"] * p) for r in counts
            for label, p in ((1, chance[tuple(r["votes"])]), (0, 1 - chance[tuple(r["votes"])]))]
    examples = judged.sparkSession.createDataFrame(rows, "kind string, votes array<int>, label double, weight double")
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(
        examples.select("label", "weight", array_to_vector(_features()).alias("features")))
    return model.coefficients.toArray().tolist(), float(model.intercept)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with ``base``, the spans of the base rules, and ``spans``, all spans found.

    A span is (start, order, end, kind), in characters (Unicode code points) from 0, the end exclusive; arrays are
    sorted. Base spans always stay; a proposal counts if it passes its kind's checks, overlaps no base span, and the
    classifier takes it for personal data. Null and empty texts have no spans; repeated rows give a row
    each, also with a null id. Other columns are ignored, so their names can't clash. An empty
    table gives an empty result.
    """
    matches = find_matches(docs, id_col, text_col)
    judged = reliable_checkpoint(matches.withColumn("votes", F.array(*_votes())).drop("before", "after", "value", "gap", "place"))
    model = train_span_classifier(judged.where("kind is not null"))
    accepted = F.lit(False)
    if model:
        weights, intercept = model
        worth = F.aggregate(F.zip_with(_features(), F.array(*map(F.lit, weights)), lambda x, w: x * w), F.lit(intercept), lambda a, b: a + b)
        accepted = worth > 0
    base = ~F.col("proposal") & F.col("valid")
    earlier, later = (Window.partitionBy("row").orderBy(o) for o in (F.col("start").asc(), F.col("start").desc()))
    clear = (F.coalesce(F.max(F.when(base, F.col("end"))).over(earlier) <= F.col("start"), F.lit(True))
             & F.coalesce(F.min(F.when(base, F.col("start"))).over(later) >= F.col("end"), F.lit(True)))
    span = F.struct("start", F.array_position(F.lit(KINDS), F.col("kind")).alias("order"), "end", "kind")
    sure = judged.withColumn("base", base).withColumn("more", F.col("proposal") & F.col("valid") & accepted & clear)
    return (sure.groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("base"), span))).alias("base"),
        F.array_sort(F.collect_list(F.when(F.col("base") | F.col("more"), span))).alias("spans")).drop("row"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
