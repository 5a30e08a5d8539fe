"""Stages that choose documents lose no others, whatever ids and column names these have."""

from __future__ import annotations

from collections import Counter

import pytest

from shopgrid.llm import mixing, shingle_join
from tests.llm.corpora import frame, prose

NAMES = ["key", "row", "kept", "copies", "has_words"]


def test_near_duplicates_keep_rows_without_ids_and_shared_ids(spark):
    a, b, c = prose(40, 1), prose(40, 2), prose(40, 3)
    near = a + " more"
    rows = [(None, a), (None, near), (None, b), (7, c), (7, a + " x y"), (7, c), (8, c), (9, prose(40, 4)), (9, prose(40, 5)), (None, None), (None, ""), (1, " "), (1, " ")]
    kept = Counter((r.doc_id, r.text) for r in shingle_join.keep_one(frame(spark, [(i, t, "en", "s") for i, t in rows])).collect())
    assert kept == Counter([(None, b), (7, c), (7, a + " x y"), (9, prose(40, 4)), (9, prose(40, 5)), (None, None), (None, ""), (1, " "), (1, " ")])


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("stage", [shingle_join.keep_one, mixing.take])
def test_columns_keep_their_names_and_values(spark, stage, name):
    docs = frame(spark, [prose(30, k) for k in range(3)]).withColumnRenamed("extra", name)
    out = stage(docs)
    assert out.columns == docs.columns and {r[name] for r in out.collect()} == {"x"}


@pytest.mark.parametrize("stage", [shingle_join.keep_one, mixing.take])
def test_no_documents_give_none(spark, stage):
    assert stage(frame(spark, [])).collect() == []
