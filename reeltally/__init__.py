"""Player-behaviour analytics for slot games, built on PySpark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` and
``models`` implement the analyses as DataFrame transformations, ``plans`` wires them into runnable
jobs and ``streaming`` updates results incrementally as rows arrive.
"""

__version__ = "0.1.0"
