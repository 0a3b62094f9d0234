"""The document manifest against a plain hash tree in Python, on rows made up for the tests."""

import hashlib

import pytest

from matchtally.llm.merkle_manifest import build_manifest, check_documents

DOCS = "doc_id long, source string, lang string, n_chars long, text string, found string, parent string, start long"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def tree(hashes: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """The root, and per leaf the runs on its way up with its place in each."""
    paths, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for path, i in zip(paths, at):
            path.append((hashes[i // 16 * 16:i // 16 * 16 + 16], i % 16))
        hashes = [digest(*hashes[i:i + 16]) for i in range(0, len(hashes), 16)]
        at = [i // 16 for i in at]
    return hashes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))) for s in sources]
    trees = [tree([leaf(r, r[4]) for r in group]) for group in groups]
    root, upper = tree([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, paths), above in zip(groups, trees, upper):
        for row, path in zip(group, paths):
            proof, folded = "", leaf(row, row[5])
            for run, i in path + above:
                proof += "".join(run[:i] + run[i + 1:])
                folded = digest(*run[:i], folded, *run[i + 1:])
            out.append((row[0], leaf(row, row[4]), subroot, root, digest(proof), folded, folded == root))
    return sorted(out, key=str)


def row(i, source, text, found=None):
    return (i, source, "en", None if text is None else len(text), text, text if found is None else found, "x", 7)


CASES = {
    "many sources": [row(i, f"s{i % 19:02}" if i % 2 else "hot", f"text {i}", "changed" if i % 5 == 0 else None) for i in range(700)]
    + [row(1000, None, None), row(1001, None, ""), row(None, "hot", "no id"), row(3, "hot", "same id"), row(1002, "é", "a" * 70_000)],
    "one source": [row(i, "s", f"text {i}", "changed" if i == 7 else None) for i in range(17)],
    "one document": [row(1, "s", "text")],
    "one changed document": [row(1, "s", "text", "changed")],
}


@pytest.mark.parametrize("case", CASES)
def test_manifest_equals_a_plain_hash_tree(spark, case):
    found = check_documents(build_manifest(spark.createDataFrame(CASES[case], DOCS), "found"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(CASES[case])


def test_unchanged_documents_are_verified_and_none_give_none(spark):
    docs = spark.createDataFrame(CASES["one source"], DOCS)
    assert all(r.verified for r in check_documents(build_manifest(docs)).collect())
    empty = build_manifest(docs.limit(0))
    assert empty.root is None and check_documents(empty).collect() == []
