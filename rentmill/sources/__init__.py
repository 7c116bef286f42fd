"""Input readers and output table storage for any Hadoop-compatible file system."""
