"""A PySpark data lake and analytics for hourly archives of code-hosting events.

Raw files (bronze) are transformed into flattened events (silver), hourly counts (gold) and a
serving table (fact). Downstream reports show which activity changes at weekends and which is steady.
"""
