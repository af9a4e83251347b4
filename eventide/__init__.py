"""eventide: keyed-event analytics as composable Spark DataFrame functions.

Every operator takes and returns a DataFrame, so jobs compose with
``df.transform``. Arrival order is always an explicit column (``seq`` or
``offset``); nothing depends on the physical order of rows.
"""

__version__ = "0.1.0"
