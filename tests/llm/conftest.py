"""Fixtures for the corpus tests."""

import pytest

from skytally.llm.corpus import BLOCK_BYTES_SETTING
from skytally.session import changed_settings
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory):
    """Return null, blank, duplicate and very long documents, with conflicting extra columns."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture
def small_blocks(spark):
    """Lower the block size so that even a small corpus spans many blocks and shards."""
    with changed_settings(spark, {BLOCK_BYTES_SETTING: 4000}):
        yield
