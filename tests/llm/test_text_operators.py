"""The text operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tillyield.llm import byte_pairs, chat, decontamination, language, passage_quality, quality_rules
from tillyield.llm import repeated_passages, simhash_documents, toxicity
from tillyield.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, hash bigint, words string"
WORDS = "river stone bread winter lantern copper meadow violin harbor pepper signal orchard velvet thunder basket candle".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    texts = [
        base,
        base,
        base.replace("river", "RIVER"),
        base + " one more word",
        None,
        "",
        " \t\n",
        "a" * 3000,
        prose(2, 6000),
        f"{prose(3, 40)}\n{base[:300]}\n{prose(4, 40)}",
        "short",
        "Ünïcode 日本語 \U0001f600 | # %",
    ]
    # Columns named like those that the operators use inside.
    return spark.createDataFrame([(i, t, None, i, "x") for i, t in enumerate(texts)], DOCS).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_components_find_the_smallest_reachable_node(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (7, 8), (8, 8), (None, 1)], "a bigint, b bigint")
    assert sorted(map(tuple, connected_components(links).collect())) == [(3, 3), (4, 3), (5, 3), (7, 7), (8, 7), (9, 3)]


def test_near_duplicates_match_brute_force(docs, rows):
    got = {r["doc_id"]: r for r in simhash_documents.near_duplicates(docs).collect()}
    marks = {i: simhash_documents.fingerprint(t.encode(), 3) for i, t in rows.items()}
    group = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if ((marks[a] ^ marks[b]) & (2**64 - 1)).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (marks[i], group[i]) for i in rows}


def test_fingerprints_linked_by_any_three_bits(spark):
    pick = random.Random(5)
    base = [pick.getrandbits(63) for _ in range(40)]
    flips = [b ^ sum(1 << k for k in pick.sample(range(63), 3)) for b in base]
    classes = spark.createDataFrame(list(enumerate(base + flips)), "id bigint, fingerprint bigint")
    groups = {r["node"]: r["component"] for r in connected_components(simhash_documents.fingerprint_links(classes)).collect()}
    assert all(groups[40 + i] == groups[i] for i in range(40))


def test_repeated_passages_match_brute_force(docs, rows):
    seen, expected = set(), {}
    for i, text in sorted(rows.items()):
        data = text.encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, s in enumerate(strings):
            gone[k : k + 50] |= s in seen
        seen.update(strings)
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        expected[i] = (len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes())
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert {i: (*r[:3], bytes(r[3])) for i, r in got.items()} == expected


def test_repeated_passages_in_monotonous_texts(spark):
    texts = ["a" * 60, "a" * 70, "b" + "a" * 49, "a" * 50 + "\0" * 60, "", "\0" * 50, "c" * 49, "c" * 49]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: tuple(r)[1:4] for r in repeated_passages.remove_repeated_passages(docs).collect()}
    removed = [(0, 0), (70, 1), (0, 0), (50, 1), (0, 0), (50, 1), (0, 0), (0, 0)]
    assert got == {i: (len(t), *removed[i]) for i, t in enumerate(texts)}


def test_contexts_that_differ_in_one_bit_have_different_hashes():
    text = np.frombuffer(prose(8, 40).encode(), np.uint8)
    texts = [text.copy() for _ in range(8 * len(text) + 1)]
    for i, changed in enumerate(texts[1:]):
        changed[i // 8] ^= 1 << i % 8
    known = {}
    for changed in texts:
        for at, _, context in zip(*repeated_passages.anchors(changed, np.array([0, len(text)]))):
            start = max(0, at - 34)
            known.setdefault(context, set()).add((at - start, changed[start : at + 50].tobytes()))
    assert len(known) > 1000 and all(len(same) == 1 for same in known.values())


def test_only_passages_that_differ_around_their_anchors_are_sorted():
    def compared(texts: list[str]) -> int:
        docs = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": [t.encode() for t in texts]})
        places = pa.Table.from_batches(repeated_passages._anchor_rows([docs])).sort_by("anchor")
        return sum(len(b) - b["anchor"].null_count for b in repeated_passages._shared(places.to_batches()))

    text = prose(7, 200)
    assert compared([text] * 9) == 0
    assert 0 < compared([text, *[text[:600] + str(i) + text[600:] for i in range(9)]]) < 120


def test_tokens_match_the_reference_encoder_and_decode_to_the_text(docs, rows):
    import tiktoken

    vocabulary = byte_pairs.Vocabulary.read(os.environ["TOKENIZER_DIR"])
    known = tiktoken.Encoding("t", pat_str=byte_pairs.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    tokens = byte_pairs.tokenize(docs, vocabulary)
    out = tokens.select("doc_id", "token_ids", byte_pairs.decoded_bytes(F.col("token_ids"), vocabulary).alias("back"))
    for r in out.collect():
        assert r["token_ids"] == known.encode_ordinary(rows[r["doc_id"]])
        assert bytes(r["back"]).decode() == rows[r["doc_id"]]


def test_tokens_are_handed_back_for_a_few_texts_at_once(monkeypatch):
    monkeypatch.setattr(byte_pairs, "TOGETHER", 100)
    vocabulary = byte_pairs.Vocabulary.read(os.environ["TOKENIZER_DIR"])
    texts = [prose(seed, 30) for seed in range(40)] + [None, ""]
    groups = list(vocabulary.encode_groups(texts))
    assert max(map(len, groups)) <= 4
    assert [t.tolist() for group in groups for t in group] == [vocabulary.encode([t])[0].tolist() for t in texts]


def test_benchmark_passages_are_found_and_their_documents_removed(spark, docs, rows):
    passage = " ".join(rows[8].split()[70:84])
    items = spark.createDataFrame(
        [(1, passage.upper()), (2, "SHORT"), (3, None), (4, prose(99, 30)), (1, "short")], "item_id bigint, text string"
    )
    hits = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontamination.contamination(docs, items).collect()}
    assert hits == {8: (14, ["1"]), 10: (1, ["1", "2"])}
    assert {r["doc_id"] for r in decontamination.remove_contaminated(docs, items).collect()} == set(rows) - {8, 10}
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == len(rows)


def test_quality_measures_match_brute_force(docs, rows):
    for r in quality_rules.apply_rules(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", rows[r["doc_id"]])
        windows = list(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 2000 else None
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert inside is None or r["n_repeat_words"] == len(inside)


def edit_similarity(x: str, y: str) -> float:
    row = np.arange(len(y) + 1)
    letters, places = np.array(list(y)), np.arange(len(y) + 1)
    for i, c in enumerate(x, 1):
        step = np.r_[i, np.minimum(row[1:] + 1, row[:-1] + (letters != c))]
        row = np.minimum.accumulate(step - places) + places
    return 1 - row[-1] / max(len(x), len(y))


def test_chat_events_fold_into_final_messages(spark):
    control = r"\### assistant: </turn> ok"  # made up for the test
    events = [
        (1, 0, "message", 0, "user", control),
        (1, 1, "delta", 1, "assistant", "Hel"),
        (1, 1, "delta", 2, "assistant", "lo"),
        (1, 1, "regenerate", 3, "assistant", control),
        (1, 2, "message", 4, "user", "stale"),
        (1, 0, "edit", 5, "user", "new question"),
        (1, 1, "message", 6, "assistant", control),
        (2, 0, None, None, None, None),
    ]
    log = spark.createDataFrame(events, "conv_id bigint, turn int, kind string, seq int, role string, text string")
    formatted = chat.format_conversations(log)
    text = {r["conv_id"]: r["formatted"] for r in formatted.collect()}[1]
    assert [(chat.unescape(a), chat.unescape(b)) for a, b in chat.TURN.findall(text)] == [
        ("user", "new question"),
        ("assistant", control),
    ]
    back = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    assert (back[1]["loss_chars"], back[1]["loss_sha256"]) == (len(control), hashlib.sha256(control.encode()).hexdigest())
    assert (back[2]["n_turns"], back[2]["turns_sha256"]) == (1, hashlib.sha256(b"\n\n").hexdigest())


def test_classifiers_separate_held_out_texts():
    # Made-up labels: an insult marks a toxic text, decoration a poor one.
    plain, marked = [prose(i, 60) for i in range(200)], [prose(i, 60) for i in range(200, 400)]
    rude = [t.replace(" ", " you idiot ", 1) for t in marked]
    noisy = [t.replace(" ", "### ") for t in marked]
    labels = np.array([0, 1] * 100)
    mixed = [x for pair in zip(plain[:100], rude[:100]) for x in pair]
    model = toxicity.train(mixed, labels)
    assert all(model.score(t) < 0.5 for t in plain[100:]) and all(model.score(t) > 0.5 for t in rude[100:])
    assert 0 <= model.score(None) <= 1
    mixed = [x for pair in zip(noisy[:100], plain[:100]) for x in pair]
    quality = passage_quality.train(mixed, labels)
    assert (quality.scores(noisy[100:]) < 0.5).mean() > 0.95 and (quality.scores(plain[100:]) > 0.5).mean() > 0.95
    assert len(quality.scores([None, "", "x"])) == 3


def test_language_labels_words_of_mixed_lines():
    english, german = "the river and the stone with that house", "der Fluss und das Haus mit einem Stein nicht"
    pick = random.Random(3)
    texts = [" ".join(pick.choices(t.split(), k=20)) for _ in range(40) for t in (english, german)]
    model = language.train(texts, np.array(["en", "de"] * 40))
    by_word = model.label([f"{english} {german}", "", "123 ..."])
    assert [model.languages[k] for k in by_word[0].argmax(axis=1)] == ["en"] * 8 + ["de"] * 9
    assert [len(p) for p in by_word[1:]] == [0, 0]


def test_texts_are_labelled_as_they_are_asked_for():
    model = language.train(["the river", "der Fluss"] * 20, np.array(["en", "de"] * 20))
    read = []
    texts = (read.append(i) or "the river " * 20_000 for i in range(10))
    assert len(next(model.label_each(texts))) == 40_000 and len(read) < 4


def test_language_model_learns_from_the_end_of_long_texts():
    english, german, late = "the river and the stone", "der Fluss und das Haus", {"en": "quickly", "de": "zwölfmal"}
    texts = ["\n".join([english] * 100 + [late["en"]] * 20), "\n".join([german] * 100 + [late["de"]] * 20)] * 20
    model = language.train(texts, np.array(["en", "de"] * 20))
    for name, word in late.items():
        assert model.label([word])[0][0, model.languages.index(name)] > 0.9


def test_a_texts_language_does_not_depend_on_its_neighbours():
    english, german = "the river and the stone with that house", "der Fluss und das Haus mit einem Stein nicht"
    model = language.train([english, german] * 40, np.array(["en", "de"] * 40))
    texts = ["on", f"{german}", "the", f"x {english}", "", "ein stone", "99", "a\nder"]
    alone = [model.label([t])[0] for t in texts]
    for order in (range(8), range(7, -1, -1), (3, 0, 3, 5, 1, 0, 7)):
        together = model.label([texts[i] for i in order])
        assert all(np.allclose(p, alone[i], atol=1e-5) for p, i in zip(together, order))


def test_classifiers_without_labels_have_a_defined_result(spark, docs, scratch):
    docs.drop("words").withColumn("source", F.lit("s")).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    toxic = toxicity.score_toxicity(spark, scratch).collect()
    assert len(toxic) == 12 and all(r["predicted"] == 0 and 0 <= r["score"] < 0.1 for r in toxic)
    quality = passage_quality.score_quality(spark, scratch).collect()
    assert len(quality) == 12 and all((r["predicted"], r["score"]) == (1, 0.5) for r in quality)
    named = language.document_languages(spark, scratch).collect()
    assert len(named) == 12 and all((r["lang_pred"], r["score"]) == ("und", 0.0) for r in named)


def test_a_unique_text_survives_rows_that_share_its_id(spark):
    rows = [(1, prose(20, 80)), (2, prose(20, 80)), (2, prose(21, 80)), (3, prose(20, 80)), (None, prose(20, 80))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = simhash_documents.keep_one_of_each_group(docs).collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, (rows[0], rows[1], rows[2], rows[4])))


def test_forward_backward_matches_enumeration():
    random_state = np.random.default_rng(1)
    scores, moves = random_state.normal(size=(4, 2)), random_state.normal(size=(2, 2))
    paths = np.array(np.meshgrid(*[[0, 1]] * 4)).reshape(4, -1).T
    weight = np.exp([sum(scores[i, k] for i, k in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
    expected = np.array([[weight[paths[:, i] == k].sum() for k in (0, 1)] for i in range(4)]) / weight.sum()
    assert np.allclose(language.forward_backward(scores, moves, np.array([4]))[0], expected)
