"""Column expressions shared by the jobs; all are JVM-side Spark built-ins."""
