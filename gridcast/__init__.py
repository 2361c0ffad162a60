"""Race-results analytics on Spark.

Turns stored lap, qualifying and classification tables of many independent
championships into clean results, driver/team/venue features, training
tables, model fits and scored what-if grids. Every function is DataFrame in,
DataFrame out; the ``plans`` modules also offer jobs that read a folder of
stored tables.
"""

__version__ = "0.1.0"
