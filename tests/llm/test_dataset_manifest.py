"""The manifest and its proofs against a plain recursive version."""

import hashlib
import zlib

import pytest

from chargeflow.llm.dataset_manifest import manifest_with_tampering

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def fold(nodes):
    """The digest over all nodes and, per node, its siblings as (others before, others after)."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for start in runs:
            for k in range(start, min(start + 3, len(nodes))):
                for member in groups[k]:
                    paths[member].append((nodes[start:k], nodes[k + 1:start + 3]))
        groups = [sum(groups[start:start + 3], []) for start in runs]
        nodes = [sha(*nodes[start:start + 3]) for start in runs]
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))) for s in sources]
    folded = [fold([leaf(*r) for r in group]) for group in groups]
    root, tops = fold([subroot for subroot, _ in folded])
    out = []
    for group, (subroot, paths), top in zip(groups, folded, tops):
        for row, path in zip(group, paths):
            changed = zlib.crc32(str("" if row[0] is None else row[0]).encode()) % 2 == 0 and row[1] is not None
            digest = leaf(row[0], row[1].replace("\n", "") if changed else row[1], *row[2:])
            for before, after in path + top:
                digest = sha(*before, digest, *after)
            beside = [d for before, after in path + top for d in (*before, *after)]
            out.append((row[0], leaf(*row), subroot, root, sha(*beside), digest, digest == root))
    return sorted(out, key=str)


def found(spark, folder, rows):
    spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return sorted((tuple(r) for r in manifest_with_tampering(spark, folder).collect()), key=str)


def test_every_digest_equals_the_plain_version(spark, scratch):
    sizes = {None: 2, "": 1, "a": 28, "b": 3, "Ü": 4, "z": 10}
    rows = [(len(source or "") * 1000 + i * 7, f"line\n{i}" if i % 3 else "é", "en" if i % 2 else None, source, i)
            for source, n in sizes.items() for i in range(n)]
    rows += [(None, "x\ny", "en", "a", None), (None, "x\nz", "en", "a", None), (7, None, "de", "b", 0), (7, "again", "de", "b", 5), (7, "again", "de", "b", 5)]
    got = found(spark, scratch, rows)
    assert got == expected(rows)
    assert {r[-1] for r in got} == {True, False}


@pytest.mark.parametrize("n", [0, 1, 4])
def test_tables_of_few_rows(spark, scratch, n):
    rows = [(i, "a\nb", "en", "only", 3) for i in range(n)]
    assert found(spark, scratch, rows) == (expected(rows) if n else [])
