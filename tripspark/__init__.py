"""tripspark: travel analytics on Spark.

Flights, hotel stays and customers in; validated tables, flight features, per-user
profiles, trained price and gender models, batch and streaming scores, place
recommendations and descriptive summaries out. Everything is a DataFrame plan
(Spark SQL, MLlib, Structured Streaming); the driver only sees models and
small statistics.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
