"""playledger: a Spark-native warehouse and analytics library for music listening logs.

It stages raw JSON activity events and song catalogue files into typed tables, builds a
star schema (songplays, users, songs, artists, time), checks the loaded data, and reports
the most-played titles.  Every operator is an ordinary DataFrame function that Spark
plans and runs; reads and writes sit at the edges.
"""

__version__ = "0.1.0"
