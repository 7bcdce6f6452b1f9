"""Relational database round trip for the traffic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staydesk.sources.tables import Tables

# Column types of the traffic tables as the database declares them.
TRAFFIC_DDL = {
    "vehicles": "license_plate VARCHAR(20), vehicle_type VARCHAR(20), owner_name VARCHAR(100)",
    "traffic_signals": "location VARCHAR(100), status VARCHAR(10)",
    "violations": "violation_type VARCHAR(50)",
}


def jdbc_roundtrip(
    spark: SparkSession, base: str, url: str, properties: dict[str, str] | None = None, partitions: int = 8
) -> DataFrame:
    """Append the traffic tables to a database, read them back split over key
    ranges, and compare: (table_name, rows_written, rows_read, same_rows).

    Tables are appended, never overwritten. The read is a partitioned scan
    (partitionColumn over the key's min..max), so each range is one task.
    """
    t = Tables(spark, base)
    props = dict(properties or {})
    out = []
    for name, ddl in TRAFFIC_DDL.items():
        df = getattr(t, name)
        key = df.columns[0]
        df.write.option("createTableColumnTypes", ddl).mode("append").jdbc(url, name, properties=props)
        lo_hi = df.agg(F.min(key), F.max(key)).first()
        back = spark.read.jdbc(
            url, name, column=key, lowerBound=int(lo_hi[0] or 0), upperBound=int(lo_hi[1] or 0) + 1,
            numPartitions=partitions, properties=props,
        ).select(*df.columns)
        written, read = df.count(), back.count()
        same = df.exceptAll(back).limit(1).count() == 0 and back.exceptAll(df).limit(1).count() == 0
        out.append((name, written, read, same))
    return spark.createDataFrame(out, "table_name string, rows_written bigint, rows_read bigint, same_rows boolean")
