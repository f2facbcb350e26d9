import os
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from supplylens.llm import merkle, queries
from tests.conftest import data_dir


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_over(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, at):
    found = []
    for level in levels[:-1]:
        first = at - at % 16
        found += [node for i, node in enumerate(level[first : first + 16], first) if i != at]
        at //= 16
    return found


@pytest.mark.parametrize("leaves", [1, 2, 15, 16, 17, 255, 256, 257, 272, 273, 4096])
def test_positions_address_the_log(leaves):
    levels = levels_over([digest(str(i)) for i in range(leaves)])
    log = merkle.completed(levels[0], merkle.height(leaves))
    placed = {
        merkle.position(level, i, leaves, merkle.height(leaves)): node
        for level, nodes in enumerate(levels)
        for i, node in enumerate(nodes)
    }
    assert [placed[i] for i in range(len(log))] == log


def manifest_of(spark, rows):
    frame = spark.createDataFrame(rows, "place long, tree string, path string")
    return merkle.build_manifest(frame.withColumn("subroot", merkle.row_digest("place", "path")), "tree", "place", "subroot")


def test_trees_of_several_builders(spark):
    # 70,000 leaves need two logs; the columns' names are those the operator uses itself.
    rows = [(i, "large", str(i)) for i in range(70_000)] + [(1, None, None), (2, "", "x"), (2, "", "x"), (None, "é", "")]
    manifest = manifest_of(spark, rows)

    def leaf(place, text):
        return digest("-" if place is None else f"{len(str(place))}:{place}", "-" if text is None else f"{len(text)}:{text}")

    large = levels_over([leaf(i, str(i)) for i in range(70_000)])
    others = [leaf(1, None), digest(leaf(2, "x"), leaf(2, "x")), large[-1][0], leaf(None, "")]
    last = levels_over(others)
    assert manifest.root == last[-1][0]
    assert len(manifest.logs) == 2

    proofs = merkle.prove(manifest)
    assert proofs.count() == len(rows)
    wrong = proofs.where(merkle.folded(F.col("digest"), F.col("path")) != manifest.root)
    assert wrong.count() == 0
    for at in (0, 4095, 4096, 69_999):
        found = proofs.where((F.col("row.tree") == "large") & (F.col("row.place") == at)).first()
        assert found.subroot == large[-1][0]
        assert "".join(level.left + level.right for level in found.path) == "".join(siblings(large, at) + siblings(last, 2))


def test_an_empty_table_has_no_root(spark):
    manifest = manifest_of(spark, [])
    assert manifest.root is None
    assert merkle.prove(manifest).count() == 0


def test_query_finds_altered_documents(spark):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    rows = queries.proven_documents(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        altered = zlib.crc32(str(row.doc_id).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in texts[row.doc_id] or "")
        assert row.verified == (row.folded_root == row.root) == (not altered)
