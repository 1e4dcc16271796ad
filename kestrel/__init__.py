"""kestrel: distributed text, log, graph and machine-learning jobs on Spark DataFrames.

Every operator takes DataFrames and returns DataFrames; the heavy work is expressed with
Spark's DataFrame API so that Catalyst plans it and Tungsten runs it. Python only drives
iterative loops (k-means, logistic regression, ALS, PageRank, closure) and solves small
dense systems inside ``mapInPandas`` for ALS.
"""

__version__ = "0.1.0"
