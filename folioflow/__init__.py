"""folioflow: daily portfolio snapshot analytics on Spark.

Turns dated captures of leveraged share portfolios (loan-account HTML tables and
broker holdings CSVs) into curated tables, holdings and equity series with their
1, 5 and 21-snapshot changes, data-quality reports and one daily report message
per portfolio.  Every step is a DataFrame transformation keyed by
``portfolio_id``, so many portfolios run in one job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
