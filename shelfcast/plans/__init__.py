"""Warehouse jobs: each composes operators into one lazy Spark plan."""
