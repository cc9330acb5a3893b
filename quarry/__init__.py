"""quarry: Spark-native batch and streaming jobs for three workloads.

* word-label association over labelled forum posts (Unicode tokens, counts,
  pointwise mutual information, ties at the top, sketches, a classifier);
* sparse matrix products over coordinate text lines;
* delimited text tables that are registered, loaded, appended to and scanned.

Every operator is a plain function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
