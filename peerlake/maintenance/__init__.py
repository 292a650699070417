"""Apply logged write requests to the record tables.

The result is equivalent to processing requests sequentially in `seq` order, but each kind is
validated in bulk with joins. `jobs` contains the entry points, `batch` defines the temporal model
that makes this possible, and each remaining module implements the rules for one request kind.
"""
