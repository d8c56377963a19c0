"""zipcast: ZIP-by-month housing-market analytics and forecasting on Spark.

Raw landed tables (wide value files, a large market tracker, rate sheets, API
payloads, school and crime data) are conformed into processed tables, joined
into a ZIP-by-month panel, turned into a feature ("master") table, and used to
train and score random-forest forecasts of the home value 3 and 6 months ahead.
Every step is a DataFrame -> DataFrame function, so jobs compose with
``DataFrame.transform`` and run unchanged from a laptop to a large cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
