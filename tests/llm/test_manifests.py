"""Merkle manifests against a tree built one node at a time. All texts are made up."""

from hashlib import sha256
from zlib import crc32

import pytest

from gazetteer.llm import manifests

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(row, more=0):
    values = [row[0], row[3], row[2], None if row[4] is None else row[4] + more, row[1]]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The root over ``leaves`` and, for each, the digests beside its branch with their side."""
    beside, nodes = [[] for _ in leaves], [(d, [k]) for k, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[k : k + 2] for k in range(0, len(nodes), 2)]
        for run in runs:
            for k, (_, members) in enumerate(run):
                for m in members:
                    beside[m].append([(j < k, d) for j, (d, _) in enumerate(run) if j != k])
        nodes = [(digest("".join(d for d, _ in run)), sum((m for _, m in run), [])) for run in runs]
    return nodes[0][0], beside


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_plain_tree(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifests, "LEVELS", levels)
    sizes = {"de": 37, None: 5, "en": 1, "": 2, "ü": 8}
    rows = [(100 * k + i, None if i % 5 == 4 else f"tëxt {i}", lang, "web" if i % 3 else None, None if i % 4 == 3 else i)
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in manifests.document_proofs(spark, str(tmp_path)).collect()}
    trees = [sorted(r for r in rows if r[2] == lang) for lang in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))]
    lower = [plain_tree([plain_leaf(r) for r in tree]) for tree in trees]
    root, above = plain_tree([subroot for subroot, _ in lower])
    seen = 0
    for tree, (subroot, beside), further in zip(trees, lower, above):
        for row, own in zip(tree, beside):
            r = got[row[0]]
            proof = "".join(d for level in own + further for _, d in level)
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (plain_leaf(row), subroot, root, digest(proof))
            changed = crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None
            folded = plain_leaf(row, int(changed))
            for level in own + further:
                folded = digest("".join([d for left, d in level if left] + [folded] + [d for left, d in level if not left]))
            assert (r.folded_root, r.verified) == (folded, not changed)
            seen += changed
    assert len(got) == len(rows) and seen


def test_odd_rows_have_proofs(spark):
    rows = [(1, "a", 9), (1, "a", 9), (1, "b", 9), (None, None, 9), (None, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, root int")
    leaves = docs.withColumn("leaf", manifests.row_digest("doc_id", "lang"))
    proven = manifests.checked(manifests.manifest(leaves, "lang", "doc_id"), "leaf").collect()
    assert len(proven) == 5 and len({r.root for r in proven}) == 1 and all(r.folded_root == r.root for r in proven)
    assert manifests.manifest(leaves.limit(0), "lang", "doc_id").count() == 0
