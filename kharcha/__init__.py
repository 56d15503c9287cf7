"""kharcha: spending-ledger analytics and ledger maintenance on Apache Spark.

Reports work on every account holder at once (``user_id`` leads every key);
maintenance jobs apply whole batches of requests and report an outcome per
request.  See ``README.md`` for the list of jobs.
"""

__version__ = "0.1.0"
