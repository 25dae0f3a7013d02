"""The Merkle manifest against a tree built level by level in plain Python."""

import hashlib

from pyspark.sql import functions as F

from feedlake.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, tree string, place int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    written = [str(v) if v is not None else None for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in written))


def climb(nodes):
    """(root, siblings of each node on every level)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append(("".join(nodes[i // 8 * 8 : i]), "".join(nodes[i + 1 : i // 8 * 8 + 8])))
        nodes, at = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], paths


def plain_manifest(rows):
    """doc_id to (leaf, subroot, root, proof)."""
    languages = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted((r for r in rows if r[2] == name), key=lambda r: r[0]) for name in languages]
    trees = [climb([leaf(r) for r in part]) for part in parts]
    root, upper = climb([subroot for subroot, _ in trees])
    return {
        r[0]: (leaf(r), subroot, root, digest("".join(a + b for a, b in path + above)))
        for part, (subroot, paths), above in zip(parts, trees, upper)
        for r, path in zip(part, paths)
    }


def test_manifest(spark):
    languages = [None, "", "de", "en", "éo", *(f"x{i}" for i in range(8))]
    rows = [(i * i * 37 - 90_000, f"Text {i}", languages[2 + i // 4800], None, i) for i in range(5000)]  # more in one language than a block holds
    rows += [(10**12 + i, None if i % 3 else "É" * i, name, "s", None) for i, name in enumerate(languages)]
    assert len([r for r in rows if r[2] == "de"]) > merkle_manifest.BLOCK
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    got = merkle_manifest.prove_documents(table.repartition(7), changed).collect()
    want = plain_manifest(rows)
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got} == want and len(got) == len(rows)
    lowered = {r[0] for r in rows if r[0] % 5 == 0 and r[1] is not None and r[1] != r[1].lower()}
    assert {r["doc_id"] for r in got if not r["verified"]} == lowered
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in got)


def test_odd_rows(spark):
    rows = [(1, "a", "en", "s", 1), (1, "a", "en", "s", 1), (2, "b", "en", "s", 1), (2, "c", "en", "s", 1), (None, "d", "en", "s", 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = sorted((r["doc_id"] or 0, r["leaf"], r["verified"], r["root"] is None) for r in merkle_manifest.prove_documents(table).collect())
    listed, other = sorted((leaf(rows[2]), leaf(rows[3])))
    assert got == sorted([(0, leaf(rows[4]), False, True), (1, leaf(rows[0]), True, False), (1, leaf(rows[0]), True, False), (2, listed, True, False), (2, other, False, False)])
    assert merkle_manifest.prove_documents(table.limit(0)).count() == 0
    alone = merkle_manifest.prove_documents(table.limit(1)).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] == alone["folded_root"] and alone["verified"]
