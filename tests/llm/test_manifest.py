"""The Merkle manifest against hashing run by run in plain Python; all rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from dropgrid.llm import manifest

COLUMNS = "`group` string, key long, digest string, changed string"


def joined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def plain_tree(digests: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf the siblings on both sides at every level."""
    ways, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for leaf, i in enumerate(at):
            start = i - i % 8
            ways[leaf].append((digests[start:i], digests[i + 1 : start + 8]))
            at[leaf] = i // 8
        digests = [joined(*digests[i : i + 8]) for i in range(0, len(digests), 8)]
    return digests[0], ways


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1}, {"de": 513, "en": 4100, None: 8, "": 64}])
def test_equals_plain_hashing(spark, sizes):
    rows = [(g, i, joined(str((g, i))), joined("new") if i % 3 == 0 else None) for g, n in sizes.items() for i in range(n)]
    made = manifest.build(spark.createDataFrame(rows, COLUMNS).repartition(5))
    groups = sorted(sizes, key=lambda g: (g is not None, g or ""))
    trees = [plain_tree([r[2] for r in rows if r[0] == g]) for g in groups]
    root, tops = plain_tree([tree[0] for tree in trees])
    expected = set()
    for g, (group_root, ways), top in zip(groups, trees, tops):
        for (_, key, digest, changed), way in zip([r for r in rows if r[0] == g], ways):
            folded = changed or digest
            for left, right in way + top:
                folded = joined(*left, folded, *right)
            beside = "".join("".join(left + right) for left, right in way + top)
            expected.add((key, digest, beside, folded, group_root))
            assert (folded == root) == (changed is None)
    found = manifest.fold(made, F.coalesce("changed", "digest")).collect()
    assert made.root == root and len(found) == len(rows) and set(map(tuple, found)) == expected


def test_repeated_rows_and_null_keys_are_leaves(spark):
    rows = [("a", 1, joined("x"), None)] * 3 + [("a", None, joined("y"), None)]
    made = manifest.build(spark.createDataFrame(rows, COLUMNS))
    assert made.root == joined(joined("y"), *[joined("x")] * 3)
    assert {r.folded_root for r in manifest.fold(made, F.col("digest")).collect()} == {made.root}


def test_no_rows(spark):
    made = manifest.build(spark.createDataFrame([], COLUMNS))
    assert made.root is None and manifest.fold(made, F.col("digest")).collect() == []


def test_null_and_empty_values_differ(spark):
    row = spark.createDataFrame([(None, "", "é")], "a string, b string, c string")
    digest = row.select(manifest.leaf(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert digest == joined("-0:2:é")
