"""Secrets in texts: credential patterns, and strings that look random.

Patterns find assigned passwords and tokens, access keys and long hex strings.
Character Markov models find the rest: one model of the transitions in random
strings, one of those in ordinary words, numbers, paths and identifiers. A string
is reported when the log-likelihood ratio speaks for the random model by a clear
margin. Both models are trained on strings of the corpus: the random one on what
the patterns find, the ordinary one on all others but those that are still to be
judged. All of it runs as DataFrame operations; only the transition counts reach
the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import SPANS, apart_from, find_spans, in_order, of_kind, replaced, written
from strata.llm.tables import column

ASSIGN = (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
          r"""["']?\x20*[:=]\x20*["']?""")
VALUE = r"[A-Za-z0-9+/_.=-]+"
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
#: Strings that the models judge. They may follow anything but letters and digits
#: that form words with Latin letters: quotes, wide spaces, Chinese characters.
STRING = r"(?<![A-Za-z0-9+/_=\p{IsLatin}\p{IsGreek}\p{IsCyrillic}\p{Nd}\x{300}-\x{36F}-])[A-Za-z0-9+/_=-]{16,}"
KINDS = ["assign", "access", "hex", "random"]

#: Log-likelihood ratio, in nats, from which a string counts as random, and its mean per transition.
MARGIN, MEAN = 12.0, 0.7
#: Transitions that the smoothing of each character counts for.
BACKING = 20.0
_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Which of them are small letters, capitals, digits and signs.
_CLASSES = np.repeat(np.eye(4), [26, 26, 10, 5], axis=0)
#: How ordinary identifiers go on from each class, where the corpus tells little.
_STEPS = np.array([[0.79, 0.07, 0.07, 0.07], [0.4, 0.4, 0.1, 0.1], [0.1, 0.1, 0.65, 0.15], [0.4, 0.25, 0.25, 0.1]])
#: Parts of the alphabet that a random string uses or leaves out, and their sizes.
_ALPHABETS = {"[a-f]": 6, "[g-z]": 20, "[A-F]": 6, "[G-Z]": 20, "[0-9]": 10, "[+/_=-]": 5}


def pattern_spans(text: Column) -> Column:
    """Spans of kind assign, access and hex."""
    assigned = F.filter(find_spans(text, ASSIGN + VALUE, "assign", signs=":="),
                        lambda s: F.length(F.regexp_replace(s["match"], "^" + ASSIGN, "")) >= 12)
    return F.concat(assigned, find_spans(text, ACCESS, "access"), find_spans(text, HEX, "hex"))


def unlabelled(string: Column) -> Column:
    """Whether only the models can tell what a string is."""
    return (F.length(string) >= 16) & string.rlike("[0-9]") & string.rlike("[A-Za-z]")


def ordinary_chances(seen: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    """Chance of each character after each other one in ordinary strings.

    ``seen`` counts the transitions of all strings, ``mixed`` those of strings
    with digits or signs. Only the latter tell how often an identifier changes
    between letters, digits and signs: in prose it hardly ever does.
    """
    steps = _CLASSES.T @ mixed @ _CLASSES
    steps = (steps + BACKING * _STEPS) / (steps.sum(axis=1, keepdims=True) + BACKING)
    common = seen.sum(axis=0) + 1
    common /= _CLASSES @ (common @ _CLASSES)
    within = (seen + BACKING * common) / (seen @ _CLASSES @ _CLASSES.T + BACKING)
    # A corpus may hold few sorts of identifiers and few words, so others keep a share.
    return (_CLASSES @ ((steps + _STEPS) / 2) @ _CLASSES.T) * (0.8 * within + 0.2 * common)


def transition_weights(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each pair of characters, random against ordinary,
    by position in the alphabet. Without any random string in the corpus, the
    random model has all transitions equally likely."""
    secret = F.transform(F.col("spans"), lambda s: F.regexp_replace(s["match"], "^" + ASSIGN, ""))
    # Strings of hex digits alone would make all other letters unlikely.
    secret = F.filter(secret, lambda s: ~s.rlike("^[0-9a-f]+$"))
    labelled = docs.select("text", pattern_spans(F.col("text")).alias("spans"))
    plain = F.regexp_extract_all(replaced(F.col("text"), in_order(F.col("spans"), KINDS), " "), F.lit("[A-Za-z0-9+/_=-]{2,}"), F.lit(0))
    strings = labelled.select(F.explode(F.array(F.struct(F.lit(1).alias("random"), secret.alias("s")), F.struct(F.lit(0).alias("random"), plain.alias("s")))).alias("x"))
    distinct = (strings.select("x.random", F.explode("x.s").alias("s")).groupBy("random", "s").agg(F.count("*").alias("n"))
                .filter((F.length("s") > 1) & ((F.col("random") == 1) | ~unlabelled(F.col("s")))))
    pairs = distinct.select("random", "n", F.col("s").rlike("[^A-Za-z]").alias("mixed"),
                            F.explode(F.expr("transform(sequence(1, length(s) - 1), i -> substring(s, i, 2))")).alias("pair"))
    size = len(_LETTERS)
    seen = np.zeros((2, 2, size, size))
    for random, mixed, pair, n in pairs.groupBy("random", "mixed", "pair").agg(F.sum("n")).collect():
        if pair[0] in _LETTERS and pair[1] in _LETTERS:
            seen[random, int(mixed), _LETTERS.index(pair[0]), _LETTERS.index(pair[1])] = n
    secrets = seen[1].sum(axis=0)
    # Secrets of other services look different, so all transitions keep half of their chance.
    random = ((secrets + BACKING / size) / (secrets.sum(axis=1, keepdims=True) + BACKING) + 1 / size) / 2
    return np.log(random / ordinary_chances(seen[0].sum(axis=0), seen[0, 1])).ravel()


def randomness(string: Column, weights: np.ndarray) -> Column:
    """Log-likelihood ratio of a string, random against ordinary. A random string
    is drawn from the parts of the alphabet that it uses, not from all of it."""
    size, table = len(_LETTERS), F.lit(weights)
    letter = lambda i: F.instr(F.lit(_LETTERS), F.substring(string, i, F.lit(1)))
    used = sum((F.when(string.rlike(part), n).otherwise(0) for part, n in _ALPHABETS.items()), F.lit(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), (F.length(string) - 1) * F.log(size / used),
                       lambda total, i: total + F.element_at(table, ((letter(i) - 1) * size + letter(i + 1)).cast("int")))


def find_secrets(docs: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """``docs`` with ``base`` (spans of the patterns) and ``spans`` (these, and
    random strings outside them), each by start. Columns of ``docs`` with these
    names give way to them. Null and empty texts have none, texts are
    searched whole, and repeated rows have the same spans. Strings of fewer than 16
    characters or without a digit are left to the patterns."""
    weights = transition_weights(docs) if weights is None else weights
    text = F.col("text")
    random = F.filter(find_spans(text, STRING, "random"), lambda s: unlabelled(s["match"]))
    marked = docs.withColumn("base", pattern_spans(text))
    more = F.filter(apart_from(random, F.col("base")), lambda s: randomness(s["match"], weights) >= F.greatest(F.lit(MARGIN), MEAN * (F.length(s["match"]) - 1)))
    return (marked.withColumn("spans", in_order(F.concat("base", more).cast(SPANS), KINDS))
            .withColumn("base", in_order(F.col("base"), KINDS)))


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; other columns stay, whatever their names."""
    packed = docs.select("text", F.struct(*map(column, docs.columns)).alias("row"))
    text = replaced(F.col("text"), F.col("spans"), mark)
    return find_secrets(packed).select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: counts by kind, a digest of the pattern spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", *[of_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS[:3]],
                        F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
