"""Keep destination tables in sync with changing source tables using Apache Spark."""
