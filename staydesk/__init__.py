"""staydesk: Spark jobs for the operational records of a hotel reception desk,
a visitor desk and a traffic-camera office.

Every job is a plain function from DataFrames (or a folder of Parquet tables) to
a DataFrame, so the same code serves batch runs, tests and streaming where the
logic is stateless.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
