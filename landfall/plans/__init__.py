"""Runnable jobs and reports. Each takes a SparkSession and a tables folder."""
