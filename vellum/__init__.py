"""vellum: machine learning on Spark tables.

Feature preparation from delimited text and images, binary classification with
evaluation and parameter sweeps, collaborative-filtering recommendations with ranking
metrics, k-means clustering and dimensionality reduction by PCA and SVD.  Every job takes
and returns DataFrames and runs as Spark jobs.
"""

__version__ = "0.1.0"
