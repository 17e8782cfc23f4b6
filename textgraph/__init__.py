"""textgraph: word counts, friend recommendations and run-log analytics on Spark DataFrames.

Every operator is a function from DataFrame to DataFrame built from Spark's built-in
expressions, so Catalyst plans it, prunes columns, pushes filters into the scan and
keeps the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
