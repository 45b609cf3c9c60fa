"""The manifest against a plain tree, over branches of many sizes."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tessera.llm import merkle

SCHEMA = "doc_id long, source string, text string, digest string, at int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[tuple[str, list[int]]], proofs: dict[int, str]) -> str:
    """The last node; each row's proof gets its siblings on the way."""
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for own, (_, rows) in enumerate(run):
                for row in rows:
                    proofs[row] += "".join(digest for at, (digest, _) in enumerate(run) if at != own)
        nodes = [(sha("".join(d for d, _ in run)), [r for _, rows in run for r in rows]) for run in runs]
    return nodes[0][0]


def leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def test_manifest_equals_a_plain_tree(spark):
    sizes = {None: 4, "": 1, "a": 9, "b": 729, "ä": 731, "z": 1500}
    rows = [(i, source, f"text {i}\n é", "x", 1) for source, n in sizes.items() for i in range(n)]
    rows += [(None, "a", None, None, None), (None, "a", None, None, None), (3, "a", "again", "x", 1)]
    leaves, proofs, tops = [leaf(r) for r in rows], dict.fromkeys(range(len(rows)), ""), []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((i for i, r in enumerate(rows) if r[1] == source), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaves[i]))
        tops.append((climb([(leaves[i], [i]) for i in own], proofs), own))
    root = climb(tops, proofs)
    subroots = {i: top for top, own in tops for i in own}

    made = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA), ["doc_id", "source", "text"], keep=["at"])
    got = made.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("siblings"),
                      merkle.folded_root(F.col("leaf"), F.col("proof")).alias("folded"),
                      merkle.folded_root(F.sha2("leaf", 256), F.col("proof")).alias("forged"), "at").collect()
    want = [(r[0], leaves[i], subroots[i], root, sha(proofs[i])) for i, r in enumerate(rows)]
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(want, key=repr)
    assert all(r.folded == root and r.forged != root for r in got)


def test_single_row_and_empty_table(spark):
    one = merkle.build_manifest(spark.createDataFrame([(1, "a", "t", None, None)], SCHEMA), ["text"]).first()
    assert one.leaf == one.subroot == one.root == sha("1:t") and one.proof == ""
    assert merkle.build_manifest(spark.createDataFrame([], SCHEMA), ["text"]).count() == 0
