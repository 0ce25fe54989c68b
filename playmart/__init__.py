"""playmart: a Spark-native warehouse for music-streaming activity.

It stages a JSON activity log and a JSON song catalog into typed tables,
builds a star schema (the ``songplays`` fact and the ``users``, ``songs``,
``artists`` and ``time`` dimensions), checks the declared column rules, and
answers listening questions over the result.  Everything runs as Spark
DataFrame plans; the library never pulls table data to the driver.
"""

__all__ = ["schemas", "session"]
