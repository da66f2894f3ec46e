from __future__ import annotations

import duckdb
import pytest
from hypothesis import HealthCheck, settings

from nightledger.llm.corpus_counts import BATCH_BYTES_CONF
from nightledger.llm.jaccard import TILE_SHINGLES_CONF
from nightledger.llm.queries import TRAINING_TOKENIZER
from nightledger.llm.tokenizing import DocumentTokenizer, get_tokenizer_path
from tests.support import new_session

# Other tests run Spark jobs concurrently, so Hypothesis timing checks are unreliable.
settings.register_profile(
    "beside Spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("beside Spark")


@pytest.fixture(scope="session")
def finely_divided(spark):
    """A session that splits a small corpus into many batches, key partitions and tiles, with broadcasts disabled."""
    limits = {BATCH_BYTES_CONF: "20000", TILE_SHINGLES_CONF: "1000"}
    return new_session(spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def tokenizer():
    return DocumentTokenizer(get_tokenizer_path(TRAINING_TOKENIZER))


@pytest.fixture(scope="module")
def database(sample):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{sample}/documents.parquet'"
    )
    return connection
