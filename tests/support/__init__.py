"""Helpers for building test inputs and computing expected results without Spark."""
