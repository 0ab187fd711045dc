"""Phrases against a plain recount, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tillyield.llm import collocations

DOCS = "doc_id bigint, text string, lang string, word string, n bigint, a bigint"


def recount(rows, least, top, covered):
    words, grams = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = tuple(re.findall(r"[^\x20\x09]+", piece))
            words[lang or "und"] += len(found)
            for k in (1, 2, 3):
                grams.update((lang or "und", found[i : i + k]) for i in range(len(found) - k + 1))
    often = {g: a for g, a in grams.items() if len(g[1]) > 1 and a >= least}
    hidden = {(lang, p[i : i + 2]) for (lang, p), a in often.items() if len(p) == 3 for i in (0, 1)
              if 100 * a >= covered * grams[lang, p[i : i + 2]]}
    out = {}
    for (lang, p), a in often.items():
        if (lang, p) not in hidden:
            cuts = [(grams[lang, p[:k]], grams[lang, p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return sorted(
        (lang, i, p.decode(), -a, l, r, words[lang], -s)
        for lang, found in out.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)
    )


@pytest.mark.parametrize("shard", [4_000_000, 700])
def test_phrases_match_a_recount(spark, monkeypatch, shard):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard)
    monkeypatch.setattr(collocations, "FILTER_SIZE", 500)
    monkeypatch.setattr(collocations, "TEXT_STEP", 300)
    pick, names = random.Random(8), ["New", "york", "CITY", "the", "of", "Über", "日本", "a\x00b", "new"]
    rows = [(i, None if i == 5 else "", "en", "x", 1, 2) for i in range(8)]
    for i in range(300):
        text = "".join(pick.choice(names) + pick.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for _ in range(pick.randrange(40)))
        rows.append((i, text, pick.choice(["en", "en", "de", None]), "x", 1, 2))
    rows += [(1, "again and again and again " * 500, "fr", "x", 1, 2)] * 2
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = sorted(map(tuple, collocations.collocations(docs, top=60).collect()))
    assert got == recount(rows, 10, 60, 50)


def test_no_text_gives_no_phrases(spark):
    docs = spark.createDataFrame([(1, None, None, "", 1, 1)], DOCS)
    assert collocations.collocations(docs).count() == collocations.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 17, 32])
def test_filters_lose_nothing(bits):
    numbers = np.random.default_rng(3).integers(0, 1 << bits, (3, 5000), np.uint64)
    quotient, remainder = collocations.permute(*numbers, bits)
    assert (np.stack(collocations.restore(quotient, remainder, bits)) == numbers).all() and (quotient >> np.uint64(bits) == 0).all()
    order = np.lexsort((remainder, quotient))
    one = collocations.pack(quotient[order], remainder[order], np.ones(5000, np.uint64))
    merged = collocations.restore(*collocations.merge([one, one])[:2], bits)
    counts = dict(zip(zip(*map(np.ndarray.tolist, merged)), collocations.merge([one, one])[2].tolist()))
    assert counts == {k: 2 * n for k, n in Counter(zip(*numbers.tolist())).items()}
