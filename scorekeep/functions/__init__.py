"""Column expressions. Every function takes and returns ``Column``s built from
``pyspark.sql.functions`` so they stay inside whole-stage code generation."""
