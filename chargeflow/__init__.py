"""Rating of metered consumption on Spark.

The package reads meter readings and locale-formatted rule tables, looks up each
reading's tariff by sector and stratum, applies yearly caps and floors, checks the
result against the fact table's constraints and loads it into a small star schema.
Every step is a DataFrame operator, so one plan serves batch jobs and Structured
Streaming alike.
"""

__version__ = "0.1.0"
