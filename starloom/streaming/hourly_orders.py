"""Orders per purchase hour, followed as order rows stream in.

An order happens when it is bought and arrives when it is approved. Its hour is corrected by every
order that arrives up to two days after the hour's end; later ones are counted apart and listed in a
table of their own. Whether an order is late depends on its own two times only, so the result doesn't
change with the order of the rows, their split into deliveries or a restart.

An order may be sent again. Only its row with the earliest arrival counts, and a re-sent row can turn up
at any time, so the stream's state keeps a few times for every order. Each batch writes the rows that count
from now on, and what this changes: +1 for such a row, -1 for the row it replaces. Replaced rows are looked up
among the earlier batches, which are read only when a batch replaces any. A repeated batch
replaces its own files. The reports add the changes up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import read_if_any

#: From an hour's start until its orders count as late: the hour itself and two days.
LATE_AFTER = "INTERVAL 49 HOURS"
COUNTED = "order_id string, arrived timestamp_ntz, purchased timestamp_ntz, replaces boolean"
HOURS = "hour timestamp_ntz, orders long, late_orders long"
LATE = "order_id string, arrived timestamp_ntz, purchased timestamp_ntz, hour timestamp_ntz, change int"


def follow_orders(orders: DataFrame, output: str) -> None:
    """Count the rows of a stream of cleaned orders that have arrived since the last run, then stop.

    ``output`` holds the progress and the results. Rows without a purchase or approval time are left out.
    """
    now = F.current_timestamp()  # one value for a whole batch, kept when the batch is repeated
    counted = orders.select("order_id", F.col("order_approved_at").alias("arrived"),
                            F.col("order_purchase_timestamp").alias("purchased")).dropna() \
        .withColumn("seen", now).groupBy("order_id") \
        .agg(F.min(F.struct("arrived", "purchased", "seen")).alias("first"), F.min("seen").alias("known_since")) \
        .where(F.col("first.seen") == now) \
        .select("order_id", "first.arrived", "first.purchased", (F.col("known_since") != now).alias("replaces"))
    counted.writeStream.outputMode("update").foreachBatch(lambda rows, batch: _write_changes(rows, batch, output)) \
        .option("checkpointLocation", f"{output}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def _write_changes(counted: DataFrame, batch: int, output: str) -> None:
    spark, own = counted.sparkSession, f"{output}/counted/batch={batch}"
    counted.write.mode("overwrite").parquet(own)
    new = spark.read.schema(COUNTED).parquet(own)
    changes = new.select("order_id", "arrived", "purchased", F.lit(1).alias("change"))
    replacing = new.where("replaces").select("order_id")
    if not replacing.isEmpty():
        replaced = spark.read.schema(f"{COUNTED}, batch long").parquet(f"{output}/counted") \
            .where(F.col("batch") < batch).join(replacing, "order_id", "left_semi") \
            .groupBy("order_id").agg(F.min(F.struct("arrived", "purchased")).alias("first"))
        changes = changes.unionByName(replaced.select("order_id", "first.*", F.lit(-1).alias("change")))
    hour = F.concat(F.substring(F.col("purchased").cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    changes = changes.withColumn("hour", hour).withColumn("late", F.expr(f"arrived >= hour + {LATE_AFTER}"))
    changes.where("late").drop("late").write.mode("overwrite").parquet(f"{output}/late_orders/batch={batch}")
    changes.groupBy("hour").agg(F.sum(F.expr("if(late, 0, change)")).alias("orders"),
                                F.sum(F.expr("if(late, change, 0)")).alias("late_orders")) \
        .write.mode("overwrite").parquet(f"{output}/hours/batch={batch}")


def hourly_orders(spark: SparkSession, output: str) -> DataFrame:
    """Orders in time and late orders of every hour with a purchase."""
    return read_if_any(spark, f"{output}/hours", HOURS).groupBy("hour") \
        .agg(F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders")) \
        .where("orders + late_orders > 0")


def late_orders(spark: SparkSession, output: str) -> DataFrame:
    """The orders that arrived too late for their hour."""
    return read_if_any(spark, f"{output}/late_orders", LATE).groupBy("order_id", "arrived", "purchased", "hour") \
        .agg(F.sum("change").alias("n")).where("n > 0").drop("n")
