"""streamtally: log and message stream analytics on Spark.

Parses ``key=value || key=value`` text records, counts payload words with the
metadata tag of every occurrence over whole tables, tumbling and sliding
windows, decodes string and registry-framed Avro messages, and rebuilds timed
feeder traffic from delay-coded scripts.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so the same transform serves a bounded table and a
Structured Streaming query.
"""

__version__ = "0.1.0"
