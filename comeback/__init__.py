"""comeback: repeat-purchase analytics on Spark.

From a log of food-delivery orders the library derives per-customer order
gaps, ranks and 180-day return labels, builds calendar, cyclic and one-hot
features, splits the feature table, trains a rule baseline, logistic
regression and boosted trees with Spark MLlib, and evaluates stored or fresh
predictions with confusion matrices, per-class reports and ROC curves.

Subpackages:

* ``sources``   - declared schemas, readers, ingestion with quarantine, stored tables.
* ``functions`` - column expressions: order time, hour gaps, calendar and cyclic parts.
* ``operators`` - DataFrame operators: cleaning, order sequences, features, splits,
  profiling, models and evaluation.
* ``plans``     - whole jobs that read the tables of a folder and return a result.
* ``streaming`` - Structured Streaming jobs over the order event feed.
"""

from comeback.session import build_session, storage_root

__all__ = ["build_session", "storage_root"]
