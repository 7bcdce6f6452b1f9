"""Column expressions shared by the jobs: text cleansing, JSON field access,
timestamp text, stay arithmetic and money rules. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
