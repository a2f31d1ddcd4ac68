"""A clickstream warehouse on Spark: ingest, stage, model, validate and report on e-commerce events."""

__version__ = "0.1.0"
