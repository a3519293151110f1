"""cogniframe: Spark jobs for neuropsychological assessment reports.

The package turns spreadsheet report cells into clean rating observations and
domain score tables, profiles and tests them with rank statistics, and
evaluates classifiers on them.  Every step is a function from DataFrames to a
DataFrame, so Spark plans and distributes the whole job.
"""

__version__ = "0.1.0"
