"""Jobs over the application tables, grouped by desk. Each public job takes a
SparkSession and the folder holding the tables, and returns a DataFrame; the
DataFrame-level building blocks beside them take and return DataFrames."""
