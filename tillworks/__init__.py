"""Retail analytics jobs and skew-resistant DataFrame operators for Apache Spark."""
