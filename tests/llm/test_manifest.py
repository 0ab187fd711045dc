"""The manifest against a plain recomputation, on made-up rows."""

import hashlib

from pyspark.sql import functions as F

from tillyield.llm.manifest import document_proofs, leaf_digest

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """The root over ``nodes``, and each node's siblings before and after it on every level."""
    paths, place, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        runs = [level[i : i + 16] for i in range(0, len(level), 16)]
        for path, at in zip(paths, place):
            run = runs[at // 16]
            path.append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
        place, level = [at // 16 for at in place], [sha(*run) for run in runs]
    return level[0], paths


def test_manifest_matches_recomputation(spark):
    sizes = {None: 16, "": 1, "Z": 17, "a": 300, "é": 2}  # in the order of their bytes
    rows = [(None, None, None, None, None, "t", "d")]
    for k, (source, size) in enumerate(sizes.items()):
        rows += [((1000 * k + i) * 7 % 10007, source, "en", i, "Ünïcode TEXT" * (i % 3), "t", "d") for i in range(size)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    altered = F.col("doc_id") % 2 == 0
    found = leaf_digest(["doc_id", "source", "lang", "n_chars", F.when(altered, F.lit("other")).otherwise(F.col("text"))])
    got = {r["doc_id"]: r for r in document_proofs(docs, found=found).collect()}

    ordered = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0])) for s in sizes}
    trees = {s: climb([leaf_of(r) for r in members]) for s, members in ordered.items()}
    root, above = climb([subroot for subroot, _ in trees.values()])
    assert len(got) == len(rows)
    for (source, members), upper in zip(ordered.items(), above):
        subroot, paths = trees[source]
        for row, path in zip(members, paths):
            r, steps = got[row[0]], path + upper
            assert (r["leaf"], r["subroot"], r["root"]) == (leaf_of(row), subroot, root)
            assert r["proof_sha256"] == sha(*(before + after for before, after in steps))
            changed = row[0] is not None and row[0] % 2 == 0
            node = leaf_of((*row[:4], "other")) if changed else leaf_of(row)
            for before, after in steps:
                node = sha(before, node, after)
            assert (r["folded_root"], r["verified"]) == (node, not changed)


def test_small_manifests(spark):
    docs = spark.createDataFrame([(1, "a", None, 3, "x", "t", "d")] * 2, DOCS)
    assert document_proofs(docs.limit(0)).count() == 0
    alone = document_proofs(docs.limit(1)).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["verified"] and alone["proof_sha256"] == sha("")
    twins = document_proofs(docs).collect()
    assert len(twins) == 2 and all(r["verified"] and r["root"] == sha(r["leaf"] * 2) for r in twins)
