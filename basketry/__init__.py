"""basketry: customer analytics over retail invoice lines, on Apache Spark.

Every operator is a function from DataFrames to a DataFrame, so whole jobs
compose into one logical plan that Catalyst optimises and Spark runs at any
scale. See README.md for the map of modules.
"""

__version__ = "0.1.0"
