"""Unoptimized, Spark-free reference implementations of the library and builders for small test inputs."""
