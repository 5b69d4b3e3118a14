"""The corpus pipeline over the small tables and over odd rows."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_takes_effect(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(tables):
        pytest.skip("no such table folder")
    packed = corpus_pipeline.run(spark, tables)
    rows = packed.collect()
    assert rows and {"doc_id", "piece", "sequence_id", "offset"} <= set(packed.columns)
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
