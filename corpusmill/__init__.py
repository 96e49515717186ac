"""corpusmill: line matching, word counting and logistic regression on Spark.

Every operator takes and returns DataFrames; the work runs as Spark jobs
(scans, projections, shuffled aggregations, joins) so it scales with the
cluster. See README.md for the list of jobs.
"""

__version__ = "0.1.0"
