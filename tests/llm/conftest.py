import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture
def odd_docs(spark):
    return documents(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, settings):
    """Run a test with broadcast joins, then with shuffle joins to simulate tables too large to broadcast."""
    if request.param == "shuffle":
        settings(
            {
                "spark.matchlytics.broadcastLimitBytes": "0",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )
        settings(
            {
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "3",
            }
        )
