"""chatpulse: chat sentiment analytics on Spark.

Raw chat events and topic payloads become flat chat records, every message gets a lexicon
polarity in -1 to 1, scores fall into five bands from toxic to nice, and the tables behind a
community-health dashboard are computed with DataFrame operations, in batch and as streams.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
