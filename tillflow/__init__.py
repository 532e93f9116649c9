"""tillflow: load point-of-sale receipt XML into typed tables and analyse them with Spark."""

__version__ = "0.1.0"
