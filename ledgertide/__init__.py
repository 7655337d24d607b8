"""Monthly sales forecasting and seasonality analysis on Spark.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations,
``models`` fits and applies models, ``sources`` handles I/O, ``jobs`` and ``streaming`` run
end-to-end pipelines, and ``plans`` applies these components to a directory of retail tables.
"""

__version__ = "0.1.0"
