"""DataFrame transformations, independent of storage location.

Bar operators expect the column names of ``schemas.MINUTE_BARS`` and apply their own filters for
complete bars or valid times. Windows run only on data already aggregated to at most one row per
security and day, or per second of a day, so no single task has to hold all of a security's bars.
"""
