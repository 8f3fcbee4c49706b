"""Versioned dimensions and point-in-time attribution on PySpark."""
