"""Column expressions built only from pyspark.sql.functions, so they run in the JVM."""
