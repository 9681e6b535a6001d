import pytest


@pytest.fixture(scope="session")
def scattered_spark(spark):
    """Return a session without partition coalescing, so groups are split across tasks as on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    return session
