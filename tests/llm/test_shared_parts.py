"""Shared beginnings of conversations, repeated lines and aligned tokens, against brute force."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.alignment import Aligner, align, link_statistics, read_model
from strata.llm.bpe import byte_letters, read_definition
from strata.llm.line_dedup import keep_bitmaps, kept_text, line_keys, without_repeated_lines
from strata.llm.prefix_tree import prefix_tree
from strata.llm.scratch import Scratch


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(conversations):
    """Every beginning of ``conversations`` (id: tuple of turns) with its figures."""
    members, children = defaultdict(list), Counter()
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    children.update(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), children[node], leaves[node], saved[node],
         sha(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)))) for node, m in members.items())


def rows(df):
    return sorted(tuple(-1 if x is None else x for x in r) for r in df.collect())


def test_prefix_tree_equals_brute_force(spark):
    # Made-up turns: a third of the conversations are copies, and most others share a beginning.
    rng = random.Random(3)
    conversations = {}
    for c in range(900):
        own = tuple((rng.choice(["user", "assistant", ""]), rng.choice(["hi", "é", "", "long " * 40, "x"])) for _ in range(rng.randrange(7)))
        conversations[c * 3] = (("user", "the same"), ("assistant", "answer")) if c % 3 == 0 else own
    turns = [(c, k if k else None, r or None, t or None, 0) for c, said in conversations.items() for k, (r, t) in enumerate(said)] + [(None, 1, "user", "nobody's", 0)]
    rng.shuffle(turns)
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    for shard in (40, 100_000):  # many splits, also between copies, and few
        assert rows(prefix_tree(df, ids, shard=shard)) == tree(conversations)
    assert rows(prefix_tree(df)) == tree({c: said for c, said in conversations.items() if said})


def test_prefix_tree_of_long_and_no_conversations(spark):
    long = spark.range(2).crossJoin(spark.range(700).select(F.col("id").alias("turn"))).select(
        F.col("id").alias("conv_id"), "turn", F.lit("user").alias("role"), F.when(F.col("turn") < 600, "a").otherwise(F.col("id").cast("string")).alias("text"))
    said = {c: tuple(("user", "a" if k < 600 else str(c)) for k in range(700)) for c in range(2)}
    assert rows(prefix_tree(long, shard=1)) == tree(said)
    assert prefix_tree(long.limit(0)).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    # Made-up lines: some in very many documents, some in two or three, some short.
    rng = random.Random(4)
    lines = [f"  Line {k} of a licence that is long enough\t" for k in range(60)] + ["short", "", "ä" * 19, "ä" * 20, "Ä" * 20]
    texts = {i: "\n".join(rng.choice(lines[: 1 + i % 65]) for _ in range(rng.randrange(1, 9))) + f"\nonly document {i} has this line" for i in range(400)}
    texts |= {1000: None, 1001: "", 1002: "\n\n", 1003: "\n".join([lines[0].upper()] * 30_000), 1004: "x" * 200_000}
    held = defaultdict(set)
    for i, text in texts.items():
        for key in line_keys((text or "").encode()):
            held[key].add(i)
    want = []
    for i, text in texts.items():
        before = (text or "").split("\n")
        keys = [x.strip(" \t").encode().lower() for x in before]
        kept = [x for x, key in zip(before, keys) if len(held[key]) < 3 or max(held[key]) == i]
        want.append((i, "\n".join(kept), len(before), len(before) - len(kept)))
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, n_lines int")
    assert sorted(map(tuple, without_repeated_lines(docs.repartition(7)).collect())) == sorted(want)
    bitmaps = {r.doc_id: bytes(r.keep) for r in keep_bitmaps(docs).collect()}
    assert {i: kept_text(texts[i], bitmaps[i])[0] for i in bitmaps} == {i: t for i, t, _, gone in want if gone}


def test_repeated_lines_of_repeated_rows_and_no_rows(spark):
    line = "this line stands in several documents"
    docs = spark.createDataFrame([(1, line), (1, line), (2, line), (None, line), (None, line)], "doc_id long, text string")
    assert {r.n_dropped for r in without_repeated_lines(docs).collect()} == {0}  # two documents only
    more = docs.union(spark.createDataFrame([(3, line + "\nmore")], docs.schema))
    got = sorted(((r.doc_id or 0, r.text) for r in without_repeated_lines(more).collect()))
    assert got == [(0, line), (0, line), (1, ""), (1, ""), (2, ""), (3, line + "\nmore")]
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_aligned_tokens_equal_brute_force(spark):
    folder = os.environ["TOKENIZER_DIR"]
    definition, model = read_definition(spark, f"{folder}/byte_bpe_50k.json"), read_model(spark, f"{folder}/piece_bpe_32k.model")
    a_side, b_side = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    a_side.encode_special_tokens = True
    letters = {letter: byte for byte, letter in byte_letters().items()}
    a_bytes = {k: bytes(letters[x] for x in token) for token, k in a_side.get_vocab(False).items()}
    b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(map(b_side.id_to_piece, range(32000)))]
    # Made-up texts: prose, white space, special tokens as plain text, rare letters, long runs.
    texts = [None, "", " ", "the cat sat on the mat, the end.", "the cat sat on the mat, the end.", "a  b\t\tc\n\n d", "<|endoftext|></s>it's",
             "naïve Übermaß 漢字 \U0001F600​ é", "▁ marks no space", "nul \x00 byte", "x" * 5000, " " * 3000 + "end", "the " * 4000, "unbelievable tokenization " * 50]
    want, counts = [], Counter()
    for text in texts:
        a, b = (a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if b"".join(map(a_bytes.get, a)) != whole or b"".join(map(b_bytes.__getitem__, b)) != whole:
            a, b = [], []
        a_ends = list(accumulate(len(a_bytes[x]) for x in a))
        b_ends = list(accumulate(len(b_bytes[x]) for x in b))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            x, y = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            links.append((a[x - 1], b[y - 1]))
            i, j = x, y
        counts.update(links)
        want.append((len(a), len(b), ";".join(groups), links))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = [(k, n_a, n_b, groups, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
            for k, (n_a, n_b, groups, links) in enumerate(want)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    scratch, aligner = Scratch(spark, "alignment-test"), Aligner(definition, model)
    got = link_statistics(scratch.save(align(docs, definition, model)), len(aligner.b_bytes), aligner.same, scratch)
    assert sorted(map(tuple, got.select("doc_id", "n_a", "n_b", "groups", "n_links", "n_best", "count_sum").collect())) == want
    empty = scratch.save(align(docs.limit(0), definition, model))
    assert link_statistics(empty, len(aligner.b_bytes), aligner.same, scratch).count() == 0
