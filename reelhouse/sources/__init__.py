"""Sources and sinks: table readers, document schemas, JSON landing and dated Parquet."""
