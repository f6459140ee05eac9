"""restledger: population-scale sleep-debt analytics on Spark.

Raw wearable payloads become one stored night per subject, dataset and night;
each night is measured against the subject's target, and reports give
windowed debt, running balances, severity zones, coverage, backfill plans,
late corrections and restatement of history when a target changes.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst plans the whole job and the work stays in
the JVM. Job functions in :mod:`restledger.plans` take a SparkSession and the
folder that holds the tables.
"""

__all__ = ["schemas"]
