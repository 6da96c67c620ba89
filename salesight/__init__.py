"""salesight: sales analytics on Spark.

Reads sale lines, a customer directory and current-weather replies; joins,
summarizes and stores them as tables. See README.md for the job list.
"""

__version__ = "0.1.0"
