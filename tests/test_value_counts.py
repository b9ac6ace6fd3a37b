from pyspark.sql import functions as F

from shrinkfit.operators import levels
from tests.comparison import assert_same_rows


def test_value_counts_keeps_partitions_below_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(levels, "_ROWS_PER_TASK", 2_000)
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, NULL, id div 2) AS value", "2 AS n"
    )
    counts_df = levels.value_counts(df, "value", 20_000)
    assert_same_rows(counts_df, df.groupBy("value").agg(F.sum("n").alias("n")))
    assert (
        max(
            size
            for _, size in counts_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2_000
    )
