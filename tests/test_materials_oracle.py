"""Material and delivery jobs in Spark against their SQL restatement, on the sample tables."""

from __future__ import annotations

import pytest

from tallyspark import queries as q
from tallyspark.operators import materials_sql as sql

from .helpers import assert_same_rows, duck

CASES = [
    ("conform_materials", sql.CONFORM_MATERIALS_SQL),
    ("material_batch_list", sql.MATERIAL_BATCH_LIST_SQL),
    ("creative_lifecycle", sql.CREATIVE_LIFECYCLE_SQL),
    ("material_diff_previous", sql.MATERIAL_DIFF_PREVIOUS_SQL),
    ("sync_summary", sql.SYNC_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, statement):
    source = str(data_root / folder)
    assert_same_rows(getattr(q, name)(spark, source), duck(source), statement)
