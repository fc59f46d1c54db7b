"""martflow: a Spark-native real-time e-commerce warehouse.

Raw app logs and database change feeds land as message topics.  martflow
routes and decodes them (ODS), keeps dimensions current and enriches facts
(DWD), joins orders to their lines and splits each paid total over the lines
to the cent (DWS), and reports active devices and revenue by day, hour, brand
and province (ADS).  Every rule is a ``DataFrame -> DataFrame`` function that
runs the same in batch and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
