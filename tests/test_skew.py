"""A URL holding most capture rows is split across tasks, not funnelled into one.

The captures here are made up for the test: one hot URL carries two thirds
of all rows.  With broadcasts off and small skew thresholds, adaptive
execution must split the hot partition of the stored-URL anti-join, and the
result must still be complete.
"""

from pyspark.sql import functions as F

from pampa.operators.selection import skip_stored

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_url_is_split_in_the_anti_join(spark):
    saved = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        ids = spark.range(300_000)
        caps = ids.select(
            F.when(F.col("id") % 3 != 0, F.lit("http://hot.ar/"))
            .otherwise(F.concat(F.lit("http://x.ar/"), F.col("id").cast("string")))
            .alias("url"),
            F.col("id").alias("seq"),
        )
        stored = spark.range(0, 300_000, 6).select(F.concat(F.lit("http://x.ar/"), F.col("id").cast("string")).alias("url"))
        out = skip_stored(caps, stored)
        n = out.count()
        plan = out._jdf.queryExecution().executedPlan().toString()
        counted = out.groupBy().count()
        counted.collect()
        final = counted._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert n == 200_000 + 50_000
    assert "skew=true" in final or "skew=true" in plan
