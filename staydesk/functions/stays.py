"""Stay arithmetic: nights and amounts of bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def nights(check_in: Column, check_out: Column) -> Column:
    """Calendar days from the date of check-in to the date of check-out, 0 unless positive."""
    return F.greatest(F.datediff(F.to_date(check_out), F.to_date(check_in)), F.lit(0)).cast("bigint")


def with_stay_amounts(bookings: DataFrame, rooms: DataFrame, categories: DataFrame) -> DataFrame:
    """Bookings plus nights, category_id, category_name and amount.

    amount is nights times the category's nightly price, 0.00 when the room or
    its category is unknown. The joins are plain left joins: rooms and
    categories are dimensions, so adaptive execution turns them into broadcast
    joins when their measured size is under the broadcast threshold and keeps a
    sort-merge join (with skew splitting for hot rooms) otherwise.
    """
    r = rooms.select(F.col("id").alias("_room_id"), F.col("category_id"))
    c = categories.select(
        F.col("id").alias("_cat_id"), F.col("name").alias("category_name"), F.col("price_per_night")
    )
    out = (
        bookings.join(r, bookings["room_id"] == r["_room_id"], "left")
        .join(c, F.col("category_id") == c["_cat_id"], "left")
        .withColumn("nights", nights(F.col("check_in"), F.col("check_out")))
        .withColumn(
            "amount",
            F.coalesce((F.col("price_per_night") * F.col("nights")).cast(MONEY), F.lit(0).cast(MONEY)),
        )
        # a category is known only through a known room
        .withColumn("category_id", F.when(F.col("_room_id").isNotNull(), F.col("category_id")))
        .withColumn("room_known", F.col("_room_id").isNotNull())
        .withColumn("category_known", F.col("_cat_id").isNotNull())
    )
    return out.drop("_room_id", "_cat_id", "price_per_night")
