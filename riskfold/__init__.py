"""riskfold: relational credit-risk feature engineering, model training and
request scoring on Apache Spark.

The library turns one-to-many history tables into per-applicant features,
joins them into a wide table, trains and evaluates default models, and
validates and scores new applications in batch or with Structured Streaming.
Everything is expressed with the DataFrame API, MLlib and Structured
Streaming so that Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
