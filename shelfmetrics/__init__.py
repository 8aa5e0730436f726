"""shelfmetrics: sales and inventory analytics on Spark.

A daily batch turns five retail tables (sales lines, stock snapshots, stores,
products and a retail calendar) into published dimensions and a
week x store x product fact of thirteen sales and stock metrics. Around that
job sit the snapshot export, the landing-area arrival checks, data-quality
reports and analyst queries over the published tables.
"""

__version__ = "0.1.0"
