"""Byte-pair encoding and decoding of whole corpora.

The words of each batch that were not met before go into a trie, which is
walked depth first. The encoding of a word is the encoding of a shorter prefix
and one more token, so every node needs only its last token, found among the
vocabulary's tokens that end there: it is the one that the merges leave whole
beside the token before it. Prefixes that words share are encoded once.

Tokenizer files are those of the ``tokenizers`` library: a BPE model whose
word-final tokens carry a suffix, with a pattern that picks the words.
"""

from __future__ import annotations

import json
import unicodedata
from collections import ChainMap
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import column

#: Words, pieces of text and pairs of tokens that a task remembers before it starts afresh.
KNOWN_WORDS, KNOWN_PIECES, KNOWN_PAIRS = 300_000, 600_000, 150_000
#: Texts that are encoded at a time, and letters from which a word is walked letter by letter.
TEXTS, LONG_WORD = 500, 200


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts with the BPE model of a tokenizer file given as JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        # The longest token for each two last letters: no longer one need be tried.
        self.reach: dict[str, int] = {}
        for token in self.vocabulary:
            body = token.removesuffix(self.end) or token
            tail = body[-2:] + token[len(body) :]
            self.reach[tail] = max(self.reach.get(tail, 1), len(body))
        self.letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # White space is one space to the pattern, as the file's normalizer makes it.
        self.words = regex.compile(pattern, regex.V0)
        self.tokens = [""] * (1 + max(*self.vocabulary.values(), *self.special.values()))
        for text, number in (self.vocabulary | self.special).items():
            self.tokens[number] = text
        self.marks = {(text,): number.to_bytes(4, "little") for text, number in self.special.items()}
        self.known: dict[str, bytes] = {}  # by word
        self.pieces: dict[str, bytes] = {}  # by text between spaces
        self.made = {a + b: (rank, (a, b)) for (a, b), rank in reversed(self.ranks.items())}
        self.whole = lru_cache(None)(self._is_whole)
        self.stays = lru_cache(KNOWN_PAIRS)(self._stays)

    def _merge(self, parts: list[str]) -> list[str]:
        """Plain BPE of a few symbols: merge the pair of the lowest rank, leftmost first."""
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]
        return parts

    def _symbols(self, token: str) -> list[str]:
        body = token.removesuffix(self.end) if self.end and token != self.end else token
        return [*body[:-1], body[-1] + token[len(body) :]]

    def _is_whole(self, token: str) -> bool:
        """Whether the merges make ``token`` of its own letters."""
        return self._merge(self._symbols(token)) == [token]

    def _stays(self, before: str, token: str) -> bool:
        """Whether the merges leave ``token`` whole next to the token before it.

        Undoes the merges of both tokens, latest first, and looks at the two
        parts that meet at the border each time: had their own merge come
        before the next one on either side, it would have joined them.
        """
        if not self.whole(token):
            return False
        left, right = before, token
        until_left = until_right = len(self.ranks)
        while left:
            rank = self.ranks.get((left, right), len(self.ranks))
            if rank < until_left and rank <= until_right:
                return False
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left and (not made_right or made_left[0] > made_right[0]):
                until_left, (_, left) = made_left
            elif made_right:
                until_right, (right, _) = made_right
            else:
                break
        return True

    def _last(self, text: str, depth: int, end: str, path: list[str | None]) -> str:
        """The last token of the first ``depth`` letters of ``text``. ``path`` holds those of
        shorter prefixes, as far as they were needed; others are found on the way."""
        vocabulary = self.vocabulary
        for at in range(max(0, depth - self.reach.get(text[max(0, depth - 2) : depth] + end, 1)), depth):
            token = text[at:depth] + end
            if token in vocabulary:
                if path[at] is None:
                    path[at] = self._last(text, at, "", path)
                if self.stays(path[at], token):
                    return token
        raise ValueError(f"no token ends {text[:depth]!r}")

    def learn(self, words: set[str]) -> None:
        """Encode ``words`` by one depth-first walk over the trie of their letters.

        Sorted words are the trie's leaves in depth-first order: what a word
        shares with the one before it is the path that the walk keeps.
        """
        spelled = sorted((word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters), word) for word in words)
        vocabulary, end = self.vocabulary, self.end
        before, path = "", [""]  # the last token of every prefix on the path
        for text, word in spelled:
            size, shared = len(text), 0
            for x, y in zip(before, text):
                if x != y:
                    break
                shared += 1
            del path[shared + 1 :]
            path.extend([None] * (size + 1 - len(path)))
            if size > LONG_WORD:  # from the front, as each step back would be a call within a call
                for depth in range(1, size):
                    path[depth] = path[depth] or self._last(text, depth, "", path)
            token = self._last(text, size, end, path)
            codes, at = [vocabulary[token]], size - len(token) + len(end)
            while at:
                codes.append(vocabulary[path[at]])
                at -= len(path[at])
            self.known[word] = b"".join([code.to_bytes(4, "little") for code in reversed(codes)])
            before = text

    def split(self, text: str) -> list[str]:
        """The words of a text, lower-cased letter by letter."""
        return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _meet(self, pieces: set[str]) -> None:
        """Encode pieces of text that no space or line end cuts."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        split = {piece: self.split(piece) for piece in pieces}
        self.learn({w for words in split.values() for w in words if w not in self.known})
        self.pieces.update({piece: b"".join([self.known[w] for w in words]) for piece, words in split.items()})

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        codes = []
        for at in range(0, len(texts), 256):
            split = []
            for text in texts[at : at + 256]:
                if any(s in text for s in self.special):
                    parts = self.special_split.split(text)
                    split.append([x for k, part in enumerate(parts) for x in ([(part,)] if k % 2 else part.replace("\n", " ").split(" "))])
                else:
                    split.append(text.replace("\n", " ").split(" "))
            met = set().union(*split)
            special = {x for x in met if isinstance(x, tuple)} if self.special else set()
            if new := {x for x in met if x not in self.pieces and x not in special}:
                if len(self.pieces) + len(new) > KNOWN_PIECES:
                    self.pieces.clear()
                    new = met - special
                self._meet(new)
            known = ChainMap(self.pieces, self.marks) if special else self.pieces
            codes.extend(b"".join(map(known.__getitem__, pieces)) for pieces in split)
        return codes

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_definition(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file (a few MB), read on the driver: a local path, or one with a scheme that Spark knows."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, TEXTS) for at in range(0, batch.num_rows, TEXTS))


def encode(docs: DataFrame, definition: str, text_column: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` without the text and with ``token_ids``: little-endian unsigned
    32-bit token ids, as token files hold them; with ``decoded`` also the text
    that they decode to. Columns of ``docs`` with these names give way to them.
    A null or empty text gives no ids, texts are encoded whole, repeated rows
    get the same ids, and an empty table gives an empty result."""
    kept = [c for c in docs.columns if c not in (text_column, "token_ids", *["decoded"] * decoded)]
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)  # for this task only: an idle process should hold no memory
        for batch in _slices(batches):
            ids = encoder.encode([x or "" for x in batch.column(0).to_pylist()])
            more = {"token_ids": pa.array(ids, pa.binary())}
            if decoded:
                more["decoded"] = pa.array([encoder.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *more.values()], names=[*kept, *more])

    added = [F.lit(b"").alias("token_ids"), *([F.lit("").alias("decoded")] if decoded else [])]
    others = list(map(column, kept))
    plain = docs.select(column(text_column), *others).toDF("text", *[f"c{k}" for k in range(len(others))])  # as mapInArrow wants no dots in names
    return plain.mapInArrow(run, docs.select(*others, *added).schema)


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with the text of its ``token_ids`` in the column ``decoded``."""
    names = encoded.columns
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in _slices(batches):
            texts = [encoder.decode(x or b"") for x in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*names, "decoded"])

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit("")).schema)


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256 of each document: enough to
    compare two tokenizations of a corpus without storing either."""
    decoded = encode(docs.select("doc_id", "text"), definition, decoded=True)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def token_digest_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of the documents in ``folder``. ``tokenizer`` is
    the path of the tokenizer file; by default word_bpe_49k.json in TOKENIZER_DIR."""
    import os

    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), read_definition(spark, path))
