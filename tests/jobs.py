"""Helper for counting Spark jobs, since each job is a cluster-wide synchronization point."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    job_ids = []
    sc.addJobTag(job_tag)
    try:
        yield job_ids
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag)
