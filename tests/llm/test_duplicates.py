"""Near duplicates of texts and vectors, and repeated passages, against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from strata.llm import embedding_dedup
from strata.llm.components import connected_components
from strata.llm.embedding_dedup import near_embeddings, walk
from strata.llm.near_dedup import near_duplicates
from strata.llm.passages import STRETCH, beginnings, repeated_passages
from strata.llm.scratch import Scratch


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def prose(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies with more and more changed words, and odd rows."""
    rng = random.Random(5)
    out = [None, "", " \n ", "one", "ONE", "two words", "x " * 20_000]
    for size in (30, 90, 200):
        first = prose(rng, size)
        for changes in range(12):
            copy = list(first)
            for _ in range(changes):
                copy[rng.randrange(size)] = f"new{rng.randrange(10**6)}"
            out += [" ".join(copy), "\t".join(copy).upper()]
    return dict(enumerate(out, 10))


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(texts, 2) if (s := sets[a] & sets[b]) and 100 * len(s) >= 85 * len(sets[a] | sets[b])]
    group = smallest_reachable(texts, links)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, component_id int, id string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_near_duplicates_of_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(2, "a b c d e f"), (2, "a b c d e f"), (1, "A b c d e f"), (None, "alone here"), (None, "a b c d e f")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1, True), (2, 1, False), (2, 1, False), (None, 1, False), (None, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark, tmp_path):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(140, 139), (7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"))
    assert dict(got.collect()) == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 141)}}


def test_near_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = [list(map(float, centres[k % 12] + rng.normal(size=16) * 0.25)) for k in range(300)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]], None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a, b in combinations(usable, 2) if len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.9]
    group = smallest_reachable(range(len(vectors)), links)
    count = {i: sum(i in pair for pair in links) for i in range(len(vectors))}
    df = spark.createDataFrame([(i, v, 3) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_embeddings(df).collect()}
    assert got == {i: (count[i], group[i], group[i] == i) for i in range(len(vectors))}
    assert near_embeddings(df.limit(0)).count() == 0


def test_tree_walk_counts_dense_and_sparse_sets():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(size=(400, 8)), 5 + 0.05 * rng.normal(size=(400, 8))])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    found = walk(points[:500], points, np.ones(800, np.int64), 0.9)
    assert (found.count == (points[:500] @ points.T >= 0.9).sum(axis=1)).all()


def test_repeated_passages_are_found_whatever_surrounds_them(spark):
    rng = random.Random(9)
    passage = prose(rng, 50)
    rows = [(k, " ".join(prose(rng, 40 + k) + passage + prose(rng, 30))) for k in range(6)]
    clean = [(k, " ".join(prose(rng, 300))) for k in range(10, 20)] + [(20, None), (21, ""), (22, "short"), (None, " ".join(passage))]
    docs = spark.createDataFrame(rows + clean + [(30, "again and " * 300)], "doc_id long, text string")
    got = repeated_passages(docs).collect()
    assert {r.doc_id for r in got} == set(range(6))
    assert {r.doc_id for r in got if r.kept} == {0}
    assert len({r.component_id for r in got}) == 1
    assert all((r.start, r.end) == (40 + r.doc_id, 90 + r.doc_id) for r in got)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_every_place_of_a_shared_passage_is_found(spark):
    rng = random.Random(10)
    passage = prose(rng, 50)
    rows = [(1, " ".join(passage + prose(rng, 200) + passage + prose(rng, 100) + passage)), (2, " ".join(prose(rng, 40) + passage))]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    places = sorted((r.doc_id, r.start, r.end) for r in got)
    assert places == [(doc, start, start + 50) for doc, start in [(1, 0), (1, 250), (1, 400), (2, 40)]]


@pytest.mark.parametrize("length, changes, pairs, covered", [(50, 0, 1.0, 0.99), (60, 1, 0.65, 0.55), (100, 2, 0.9, 0.8), (200, 4, 0.99, 0.9)])
def test_words_of_shared_passages_are_reported(spark, length, changes, pairs, covered):
    """Passages inside longer lines, with words changed at equal distances: share of pairs found and of words reported."""
    rng = random.Random(length)
    rows, places = [], {}
    for pair in range(200):
        passage = prose(rng, length)
        copy = [f"new{i}" if changes and i % (length // changes) == length // changes // 2 else w for i, w in enumerate(passage)]
        for doc, words in [(2 * pair, passage), (2 * pair + 1, copy)]:
            places[doc] = rng.randrange(20, 90)
            rows.append((doc, " ".join(prose(rng, places[doc]) + words + prose(rng, 60))))
    hit = dict.fromkeys(places, 0)
    for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert places[r.doc_id] - 3 <= r.start and r.end <= places[r.doc_id] + length + 3
        hit[r.doc_id] += r.end - r.start
    assert sum(n > 0 for n in hit.values()) >= pairs * len(hit)
    assert sum(hit.values()) >= covered * length * len(hit)


def test_alike_paragraphs_are_found_as_by_brute_force(spark):
    rng = random.Random(12)
    lines = [prose(rng, 60) for _ in range(40)]
    texts = {}
    for doc in range(120):
        line = list(lines[doc % 40])
        for at in rng.sample(range(60), doc // 40):
            line[at] = f"new{doc}"
        texts[doc] = (" ".join(prose(rng, 30)), " ".join(line), " ".join(prose(rng, 45)))
    alike = set()
    for a, b in combinations(texts, 2):
        x, y = shingles(texts[a][1]), shingles(texts[b][1])
        if 5 * len(x & y) >= 4 * len(x | y):
            alike |= {a, b}
    got = repeated_passages(spark.createDataFrame([(k, "\n".join(t)) for k, t in texts.items()], "doc_id long, text string")).collect()
    whole = {r.doc_id for r in got if r.start <= 30 and r.end >= 90}
    assert len(alike - whole) <= 0.05 * len(alike)


def test_many_copies_of_a_text_share_passages(spark):
    # Invented words; each copy begins a word later, one changes every twentieth word.
    words = [f"w{i}x{i * 7 % 13}" for i in range(400)]
    changed = [w if i % 20 else f"other{i}" for i, w in enumerate(words)]
    rows = [(k, " ".join(words[k:])) for k in range(12)] + [(50, " ".join(changed)), (51, None), (52, " ".join(f"u{i}" for i in range(400)))]
    got = {r.doc_id: r.n for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
           .groupBy("doc_id").agg({"end": "count"}).withColumnRenamed("count(end)", "n").collect()}
    assert set(range(12)) <= set(got) and not {51, 52} & set(got)


def test_a_beginning_lies_in_every_stretch():
    hashes = np.random.default_rng(5).integers(0, 2**63, 500, dtype=np.uint64)
    hashes[100:160] = 7
    found = set(beginnings(hashes))
    assert found == {s + k for s in range(500 - STRETCH + 1) for k in range(STRETCH) if hashes[s + k] == hashes[s : s + STRETCH].min()}


def test_embedding_blocks_grow_up_to_their_bytes(spark, monkeypatch):
    """Many small cells and blocks give the links of one block, and no vector is sent once per cell."""
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(60, 16))
    points = np.concatenate([rng.normal(size=(300, 16)), middles[rng.integers(0, 60, 300)] + 0.3 * rng.normal(size=(300, 16))])
    df = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(points)], "vec_id long, embedding array<double>")
    whole = sorted(near_embeddings(df).collect())
    monkeypatch.setattr(embedding_dedup, "BLOCK", 20)
    monkeypatch.setattr(embedding_dedup, "BLOCK_BYTES", 40 * 16 * 8)
    saved, save = [], embedding_dedup.Scratch.save
    monkeypatch.setattr(embedding_dedup.Scratch, "save", lambda self, df: saved.append(save(self, df)) or saved[-1])
    assert sorted(near_embeddings(df).collect()) == whole
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    assert [r.n_links for r in whole] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
    assert all(table.count() <= len(points) for table in saved if "vector" in table.columns)
