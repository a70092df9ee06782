"""Scans, tagging, formatting and tokenization of texts, against plain Python."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from strata.llm import bpe, chat_format, decontaminate, personal_data, quality, secrets, toxicity
from tests.conftest import data_dir


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def noise(rng, pieces, n):
    return ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(n)]


# -- benchmark decontamination ---------------------------------------------------
def test_contamination_equals_brute_force(spark):
    rng = random.Random(4)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    items = [(k, " ".join(rng.choice("abcdefgé") for _ in range(rng.choice([1, 2, 3, 9, 10, 14])))) for k in range(12)] + [(12, None), (13, "...")]
    docs = [(k, rng.choice([" ", ", ", "-"]).join(rng.choice("abcdefgéÉA") for _ in range(rng.randrange(60)))) for k in range(60)]
    docs += [(60, None), (61, ""), (62, (items[5][1] + " ") * 400)]
    windows = {}
    for item, text in items:
        words = word.findall(lower(text))
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k : k + n]), set()).add(str(item))
    expected = {}
    for doc, text in docs:
        words, hit, found = word.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if ids := windows.get(tuple(words[k : k + n])):
                    found |= ids
                    hit.update(range(k, k + n))
        expected[doc] = (len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit))
    got = decontaminate.contamination(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_hit int"),
                                      spark.createDataFrame(items, "item_id long, text string"))
    assert {r[0]: tuple(r)[1:6] for r in got.collect()} == expected


def test_nothing_is_contaminated_without_a_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert {tuple(r)[:4] + (r.contaminated,) for r in decontaminate.contamination(docs, none).collect()} == {(1, 3, 0, 0, False), (2, 0, 0, 0, False)}
    assert decontaminate.contamination(docs.limit(0), none).count() == 0


# -- secrets and personal data ----------------------------------------------------
def as_written(found):
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_secret_patterns_equal_python(spark):
    # Made-up credentials.
    texts = noise(random.Random(1), ["token", "API_KEY", "=", ": ", '"', "abc123def456", "AKIA", "ABCDEFGH12345678", "é", " ", "0123456789abcdef", "."], 400)
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

    def plain(t):
        return as_written([(m.start(), 0, m.end(), "assign") for m in assign.finditer(t) if len(m[2]) >= 12]
                          + [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 18]
                          + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 16])

    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, None])], "doc_id long, text string")
    got = secrets.find_secrets(docs, np.zeros(len(secrets._LETTERS) ** 2)).collect()
    assert {r.doc_id: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.base) for r in got} == {k: plain(t or "") for k, t in enumerate([*texts, None])}


def test_random_strings_are_found_and_replaced(spark):
    # Made-up credentials among ordinary words.
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    key = "".join(rng.choice(letters) for _ in range(40))
    plain = "the internationalization2 of configuration_parameters and representations "
    docs = spark.createDataFrame([(1, plain * 30), (2, f"use {key} here"), (3, 'password = "correcthorse99"'), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in secrets.without_secrets(docs).collect()}
    assert got == {1: plain * 30, 2: "use [secret] here", 3: '[secret]"', 4: None, 5: ""}


def test_dated_paths_versions_and_numbered_names_stay(spark):
    # Made-up names, and made-up keys of several alphabets.
    names = ["release-notes-2024", "/articles/2023/05/12/some-title-here", "user_account_id_12345", "version-1-12-3-beta2", "2024-01-15-release-notes"]
    rng = random.Random(12)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789abcdefghijklmnopqrstuvwxyz+/"
    keys = ["".join(rng.choice(letters[:n]) for _ in range(32)) for n in (36, 62, 64)]
    prose = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    docs = prose.union(spark.createDataFrame([(-1 - k, f"see {s} there") for k, s in enumerate(names + keys)], prose.schema))
    got = {r.doc_id: r.text for r in secrets.without_secrets(docs).filter("doc_id < 0").collect()}
    assert got == {-1 - k: f"see {s if s in names else '[secret]'} there" for k, s in enumerate(names + keys)}


def test_random_strings_are_found_after_any_sign(spark):
    # A made-up key.
    key, plain = "q7RzK2mXv9LpT4wBn8YcJ3hD6sFg", "the configuration of representations "
    before = ["\u201c", "\u00a0", "\uff1a", "\u5bc6\u94a5", "\u2014", "\U0001f511"]
    docs = spark.createDataFrame([(k, f"{plain}{s}{key}") for k, s in enumerate([*before, "\u00e9", "e\u0301", "\u0436"])], "doc_id long, text string")
    got = {r.doc_id for r in secrets.without_secrets(docs).filter("text LIKE '%[secret]'").collect()}
    assert got == set(range(len(before)))


def test_every_text_trains_the_models(spark):
    docs = spark.range(6_000).selectExpr("id AS doc_id", "concat('river ', id, ' runs') AS text")
    joined = docs.groupBy((docs.doc_id % 50).alias("doc_id")).agg({"text": "collect_list"}).toDF("doc_id", "texts").selectExpr("doc_id", "concat_ws(' ', texts) AS text")
    assert np.allclose(secrets.transition_weights(docs), secrets.transition_weights(joined), atol=1e-9)


def test_personal_data_patterns_equal_python(spark):
    # Made-up numbers and addresses.
    pieces = ["1", "4", "42", "255", "0", " ", "-", ".", "+", "(", ")", "a", "@", "b.c", "_", "é", "😀", "4111111111111111", "%"]
    texts = noise(random.Random(3), pieces, 600) + ["1" * 30_000, "a" * 30_000, "a@b" + ".c" * 20_000]
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(x - 9 * (x > 9) for x in (int(c) * (1 + k % 2) for k, c in enumerate(reversed(d)))) % 10 == 0

    def plain(t):
        return as_written([(m.start(), 0, m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
                          + [(m.start(), 1, m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if all(int(x) <= 255 for x in m[0].split("."))]
                          + [(m.start(), 2, m.end(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t) if 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
                          + [(m.start(), 3, m.end(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t) if 9 <= len(digits(m[0])) <= 15])

    expected = {k: plain(t) for k, t in enumerate(texts[:600])} | {602: f"email:0:{len(texts[602])}"}
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, None])], "doc_id long, text string")
    got = {r.doc_id: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.base) for r in personal_data.find_personal_data(docs, []).collect()}
    assert got == expected | {600: "", 601: "", 603: ""}


def test_announced_local_numbers_are_found_and_dates_are_not(spark):
    # Made-up numbers; the check digits of the first two agree with those of the dates below them.
    numbers = ["call 555-123-4567", "phone: 555-123-4568", "call (212) 555-0187"]
    dates = ["on 2021-05-12", "on 2021-05-13", "since 12.05.2021", "order 20210512", "call on 2021-05-12"]
    prose = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    docs = prose.union(spark.createDataFrame([(-1 - k, f"please {s} or so") for k, s in enumerate(numbers + dates)], prose.schema))
    got = {-1 - r.doc_id for r in personal_data.find_personal_data(docs).filter("doc_id < 0 AND size(spans) > 0").collect()}
    assert got == set(range(len(numbers)))


def test_labelers_settle_by_agreement():
    seen = {(1, 0, 1, 1): 900, (1, 1, 1, 1): 50, (0, 0, 1, 0): 300, (0, 1, 1, 1): 10}
    personal = personal_data.reliabilities(seen)
    assert personal[1, 0, 1, 1] > 0.95 and personal[1, 1, 1, 1] > 0.95 and personal[0, 0, 1, 0] < 0.05


# -- toxicity and quality: held-out accuracy ---------------------------------------
def test_toxicity_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = [r for r in toxicity.toxicity_report(spark, folder).collect() if r.held_out and r.doc_id in labels]
    toxic = [r.predicted for r in scored if labels[r.doc_id]]
    clean = [r.predicted for r in scored if not labels[r.doc_id]]
    assert sum(toxic) / len(toxic) > 0.85 and sum(clean) / len(clean) < 0.01


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    emit, step = rng.normal(size=(9, 2)), rng.normal(size=(2, 2))
    texts = [np.array([1, 5, 2, 8]), np.array([3]), np.zeros(0, int), np.array([0, 7, 7])]
    for levels, found in zip(texts, toxicity.marginals(texts, emit, step)[0]):
        n, total, toxic = len(levels), 0.0, np.zeros(len(levels))
        for code in range(2**n):
            states = [code >> k & 1 for k in range(n)]
            chance = np.exp(sum(emit[x, s] for x, s in zip(levels, states)) + sum(step[a, b] for a, b in zip(states, states[1:])))
            total += chance
            toxic += chance * np.array(states)
        assert np.allclose(found, toxic / total)


def test_quality_tells_junk_from_prose_and_takes_odd_rows(spark):
    rng = random.Random(6)
    prose = lambda: " ".join(rng.choice(["the", "river", "runs", "past", "old", "houses", "and", "fields", "slowly"]) + str(rng.randrange(90)) for _ in range(80))
    junk = lambda: " ".join(rng.choice(["BUY", "NOW", "WIN"]) + "!!!$$$" for _ in range(80))
    rows = [(k, prose() if k % 4 else junk(), f"s{k % 3}", None if k % 5 else "en") for k in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", "s1", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(100)] + [(None, 1), (5, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.quality(docs, labels).collect()}
    assert len(kept) == 202 and all(kept[k] == (k % 4 > 0) for k in range(200))
    assert quality.quality(docs, labels.limit(0)).count() == 202
    assert quality.quality(docs.limit(0), labels).count() == 0


# -- chat formatting -------------------------------------------------------------
def test_chats_read_back_whatever_they_say(spark):
    # Made-up turns full of control strings.
    rng = random.Random(8)
    pieces = ["<|", "|>", "\\", "<", "|", "end", "<|end|>", "<|turn|>", "é😀", "\n", "</s>[INST]"]
    rows = [(k % 7, k, rng.choice(["user", "assistant", None, "<|x"]), t) for k, t in enumerate([*noise(rng, pieces, 200), None, ""])]
    got = {r.conv_id: r for r in chat_format.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv, row in got.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))


def test_attachments_leave_placeholders(spark):
    part = "named_struct('kind', {}, 'text', {}, 'uri', {}, 'units', {})"
    parts = ", ".join([part.format("'text'", "'see '", "NULL", "NULL"), part.format("'image'", "NULL", "'a.png'", "2.0D"), part.format("'audio'", "NULL", "'b.wav'", "1.5D")])
    row = chat_format.format_chats(spark.sql(f"SELECT 1L AS conv_id, 0L AS turn, 'user' AS role, array({parts}) AS parts")).first()
    assert row.formatted == "<|turn|>user<|says|>see <|image|><|audio|><|end|>" and row.loss == []
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 38)]


# -- tokenization ------------------------------------------------------------------
@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_tokenizers_library(spark, tokenizer_file):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_file)
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz'ABCéÉßΣσςİ0123 \t\n\x1c\x85\xa0 .,;!中文字😀👍́ñ"
    texts = noise(rng, letters, 1500) + noise(rng, "thereinganlsout", 1500)
    texts += ["<|endoftext|> a<|startoftext|>b <|END|>", "the" * 3000, "!" * 999, "don't WE'LL", "", None]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in bpe.token_digests(docs, bpe.read_definition(spark, tokenizer_file)).collect()}
    for k, expected in enumerate(library.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        ids = np.array(expected.ids, "<u4").tobytes()
        assert (got[k].n_tokens, got[k].ids_sha256) == (len(expected.ids), hashlib.sha256(ids).hexdigest()), texts[k]
        assert got[k].decoded_sha256 == digest(library.decode(expected.ids, skip_special_tokens=False))
