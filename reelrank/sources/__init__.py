"""Sources and sinks. Paths may be on any file system that Spark can read."""
