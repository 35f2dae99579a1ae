"""DataFrame transformations.

A ``trips`` argument has the columns ``pickup_ts``, ``dropoff_ts``, ``pu_zone`` and ``do_zone``. The zones
may be the raw, nullable IDs or the string keys of a loaded table; results always use string keys.
"""
