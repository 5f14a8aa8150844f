"""Train and apply a ratings recommender and a dense-network classifier on Spark tables and streams."""

__version__ = "0.1.0"
