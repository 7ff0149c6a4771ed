"""Storage for intermediate results and job state on any file system that Spark supports."""
