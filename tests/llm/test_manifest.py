"""The hash tree and its proofs against a plain computation over lists."""

from hashlib import sha256

from pyspark.sql import functions as F

from chatterlens.llm.manifest import folded_root, manifest, row_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """The root, and for every node the digests left and right of its path."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, places):
            first = i - i % 16
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 16])))
        places = [i // 16 for i in places]
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def test_roots_and_proofs_equal_a_plain_computation(spark):
    sizes = {None: 3, "": 1, "big": 700, "run": 16, "more": 17, "é": 256, "z": 257, **{f"s{i}": 1 for i in range(12)}}
    rows = [(i, source, None if i % 3 else "en", i, None if i % 7 == 0 else f"Text é {i % 5}")
            for source, n in sizes.items() for i in range(n)]
    rows += [(None, "big", None, None, "no id"), rows[5], (3, "big", "en", 3, "same id, other text"),
             (9_000, "run", "en", 1, "very long " * 100_000)]
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0], leaf(r)))
        trees[name] = plain_tree([leaf(r) for r in groups[name]])
    root, tops = plain_tree([trees[name][0] for name in names])
    want = [(r[0], leaf(r), trees[name][0], root, path + top, r[4])
            for name, top in zip(names, tops) for r, path in zip(groups[name], trees[name][1])]

    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.repartition(5).withColumn("tree", F.lit("clash"))
    found = manifest(docs, also={"root_text": F.col("text")})
    plain = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof], r.root_text) for r in found.collect()]
    assert sorted(plain, key=str) == sorted(want, key=str)


def test_a_proof_accepts_its_row_alone(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "'s' AS source", "'en' AS lang", "id AS n_chars", "'Text' AS text")
    changed = row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.lower("text")])
    row = manifest(docs, also={"changed": changed}).select(
        F.every(folded_root(F.col("leaf"), F.col("proof")) == F.col("root")),
        F.some(folded_root(F.col("changed"), F.col("proof")) == F.col("root"))).first()
    assert tuple(row) == (True, False)


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    row = manifest(docs).first()
    assert row.leaf == row.subroot == row.root == digest("1:1----") and row.proof == []
    assert manifest(docs.limit(0)).collect() == []
