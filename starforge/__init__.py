"""starforge: conform independent football feeds into one star schema with Spark.

The package lands raw feeds, reconciles team names and incompatible ID systems,
builds dimension and fact tables with deterministic surrogate keys, checks their
integrity and answers report, measure and analytics queries over the result.
Everything runs as Spark DataFrame plans; see README.md for the job list.
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming"]
