"""Personal data in texts, found by labelers that vote.

Patterns find e-mail and IP addresses, card numbers and phone numbers. Numbers
that fit none of them may still be personal, so several weak labelers vote on
each: its form, a gazetteer of words that announce contact data, the text
around it, and check digits. Expectation-maximisation over the vote patterns
estimates how reliable each labeler is. The resulting probabilities train the
final span classifier, which decides by traits of the span and the words before it.

All of it runs as DataFrame operations. Only counts per vote pattern and per
trait pattern, a few dozen rows each, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import SPANS, apart_from, find_spans, in_order, of_kind, written

# Guards at the start keep long runs of one class of characters from being tried at each place.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Other numbers of seven digits or more, in one piece or grouped as people write them.
NUMBER = r"(?<![\w.,:/+-])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+(?![\w/-])"
KINDS = ["email", "ip", "card", "phone", "number"]

#: Words that announce contact data, in the languages of web text.
GAZETTEER = ["call", "cell", "contact", "fax", "mobile", "phone", "ssn", "tel", "telefon", "telefono", "teléfono", "téléphone", "whatsapp"]
#: Probability from which a span counts as personal, rounds of each estimate, and characters of context.
CERTAIN, ROUNDS, CONTEXT = 0.9, 200, 24
VOTES = ["form", "announced", "alone", "checked"]
TRAITS = ["at_sign", "plus", "dots", "grouped", "local", "dated", "announced", "ten_digits", "many_digits", "check_digit"]


def digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def pattern_spans(text: Column) -> Column:
    """Spans of kind email, ip, card and phone."""
    email = find_spans(text, EMAIL, "email", signs="@")
    ip = F.filter(find_spans(text, IP, "ip"), lambda s: F.forall(
        F.split(s["match"], r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    card = F.filter(find_spans(text, r"[0-9](?:[\x20-]?[0-9]){11,}+", "card"), lambda s: F.length(digits(s["match"])).between(12, 19) & F.call_function("luhn_check", digits(s["match"])))
    phone = F.filter(find_spans(text, PHONE, "phone", signs="+"), lambda s: F.length(digits(s["match"])).between(9, 15))
    return F.concat(email, ip, card, phone)


def candidates(text: Column, spans: Column) -> Column:
    """Spans of other numbers, outside ``spans``."""
    return apart_from(find_spans(text, NUMBER, "number"), spans)


def text_before(text: Column, span: Column) -> Column:
    return F.lower(F.substring(text, F.greatest(F.lit(1), span["start"] + 1 - CONTEXT), F.least(F.lit(CONTEXT), span["start"])))


def announced(before: Column) -> Column:
    return before.rlike(r"\b(" + "|".join(GAZETTEER) + r")\b")


def votes(text: Column, span: Column) -> list[Column]:
    """What each labeler says of a span: 1 personal, 0 not, -1 nothing. Phone numbers
    and dates have no check digit, so of numbers too short for a card it says nothing."""
    before = text_before(text, span)
    after, number = F.substring(text, span["end"] + 1, F.lit(CONTEXT)), digits(span["match"])
    local = r"^\(?[2-9][0-9]{2}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}$"
    checked = F.when(span["kind"].isin("email", "ip", "phone"), 1).when(F.length(number) < 12, -1).otherwise(F.call_function("luhn_check", number).cast("int"))
    return [x.cast("int") for x in (
        (span["kind"] != "number") | span["match"].rlike(local),
        announced(before),
        ~before.rlike(r"[0-9=*/%]\s*$") & ~after.rlike(r"^\s*[0-9=*/%]"), checked)]


def traits(text: Column, span: Column) -> list[Column]:
    """Traits of a span by which the final classifier decides. Numbers that end in
    groups of three, three and four digits share one, with or without a country code."""
    match, number = span["match"], digits(span["match"])
    return [x.cast("int") for x in (
        match.contains("@"), match.contains("+"), match.contains("."), match.rlike(r"[0-9][\x20()-]+[0-9]"),
        match.rlike(r"(?<![0-9])[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$"),
        match.rlike(r"^((19|20)[0-9]{2}[\x20./-][0-9]{1,2}[\x20./-][0-9]{1,2}|[0-9]{1,2}[\x20./-][0-9]{1,2}[\x20./-](19|20)[0-9]{2})\b"),
        announced(text_before(text, span)), F.length(number).between(10, 11), F.length(number) >= 12, F.call_function("luhn_check", number))]


def reliabilities(seen: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability that spans with each vote pattern are personal, by
    expectation-maximisation over labelers that err independently. The
    estimate starts from labelers that are right four times in five."""
    share, right = 0.5, {True: [0.8] * len(VOTES), False: [0.2] * len(VOTES)}
    personal: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for pattern in seen:
            chance = {y: p * math.prod(r if v else 1 - r for v, r in zip(pattern, right[y]) if v >= 0) for y, p in ((True, share), (False, 1 - share))}
            personal[pattern] = chance[True] / (chance[True] + chance[False])
        # Four spans of the starting belief keep rare patterns from settling a labeler's rate.
        total = sum(seen.values())
        share = (2 + sum(n * personal[p] for p, n in seen.items())) / (4 + total)
        for y in (True, False):
            weight = {p: n * (personal[p] if y else 1 - personal[p]) for p, n in seen.items()}
            right[y] = [(4 * (0.8 if y else 0.2) + sum(w for p, w in weight.items() if p[k] > 0)) / (4 + sum(w for p, w in weight.items() if p[k] >= 0)) for k in range(len(VOTES))]
    return personal


def fit(examples: list[tuple[tuple[int, ...], float, float]]) -> list[float]:
    """Logistic regression of (traits, personal spans, all spans), both classes
    weighing the same; the intercept comes first."""
    weights = [0.0] * (1 + len(TRAITS))
    personal = sum(y for _, y, _ in examples) or 1
    other = sum(n - y for _, y, n in examples) or 1
    for _ in range(ROUNDS * 10):
        slope = [0.001 * w for w in weights]
        for x, y, n in examples:
            score = probability(weights, x)
            gap = score * (n - y) / other - (1 - score) * y / personal
            for k, v in enumerate((1, *x)):
                slope[k] += gap * v
        weights = [w - 0.5 * s for w, s in zip(weights, slope)]
    return weights


def probability(weights: list[float], traits: tuple[int, ...]) -> float:
    return 1 / (1 + math.exp(-weights[0] - sum(w * v for w, v in zip(weights[1:], traits))))


def span_classifier(docs: DataFrame) -> list[str]:
    """Trains the final classifier on all spans of ``docs``, those of the patterns
    and the other numbers. Returns the trait patterns, of those met there, that
    it takes for personal."""
    text = F.col("text")
    spans = (docs.select("text").withColumn("base", pattern_spans(text))
             .select("text", F.explode(F.concat("base", candidates(text, F.col("base")))).alias("s")))
    voted = spans.select(F.array(*votes(text, F.col("s"))).alias("votes"), F.array(*traits(text, F.col("s"))).alias("traits"))
    counts = [(tuple(v), tuple(x), n) for v, x, n in voted.groupBy("votes", "traits").count().collect()]
    seen: dict[tuple[int, ...], int] = {}
    for pattern, _, n in counts:
        seen[pattern] = seen.get(pattern, 0) + n
    personal = reliabilities(seen)
    weights = fit([(x, n * personal[pattern], n) for pattern, x, n in counts])
    return sorted({"".join(map(str, x)) for _, x, _ in counts if probability(weights, x) >= CERTAIN})


def find_personal_data(docs: DataFrame, certain: list[str] | None = None) -> DataFrame:
    """``docs`` with ``base`` (spans of the patterns) and ``spans`` (these, and
    numbers that the classifier takes for personal), each by start. A null text has none."""
    certain = span_classifier(docs) if certain is None else certain
    text = F.col("text")
    marked = docs.withColumn("base", in_order(pattern_spans(text), KINDS))
    more = (F.filter(candidates(text, F.col("base")), lambda s: F.concat(*[x.cast("string") for x in traits(text, s)]).isin(certain))
            if certain else F.array().cast(SPANS))
    return marked.withColumn("spans", in_order(F.concat("base", more), KINDS))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: counts by kind, a digest of the pattern spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", *[of_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS[:4]],
                        F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
