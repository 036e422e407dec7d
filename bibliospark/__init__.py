"""bibliospark: publication metadata analytics on Spark.

Extracts article records from stored publisher pages, cleans them into one
article shape, loads star schemas with stable surrogate keys, and reports
publication counts by year, country, journal quartile and subject category.
Every job is a DataFrame plan over whole tables; the caller owns the session.
"""

__version__ = "0.1.0"
