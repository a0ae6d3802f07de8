"""Public-transport timetable history and real-time analytics on Apache Spark."""

__version__ = "0.1.0"
