"""Output sinks: Parquet folders on shared storage, registered in the Spark catalog."""
