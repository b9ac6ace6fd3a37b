from pyspark.sql import functions as F

from shrinkfit.operators import sampling
from shrinkfit.sources import scratch
from tests.comparison import assert_same_rows


def test_assigns_folds_round_robin_across_large_bucket_without_materializing_hash(
    spark, monkeypatch
):
    stored_dtypes, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, path: stored_dtypes.extend(df.dtypes) or original_store(df, path),
    )
    df = spark.range(900, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "1D AS y"
    )
    hash_col = sampling.sampling_hash("seed", F.col("key"))
    expected = df.withColumn("ticket", hash_col).selectExpr(
        "key",
        "y",
        "int((row_number() OVER (PARTITION BY y ORDER BY ticket) - 1) % 7) AS fold",
    )
    assert_same_rows(
        sampling.assign_folds(df, "y", hash_col, 7, max_rows_per_task=100), expected
    )
    assert stored_dtypes and not [
        name for name, dtype in stored_dtypes if dtype == "binary" or "ticket" in name
    ]
