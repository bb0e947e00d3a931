"""Who sent a request."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import unicode_trim

# Address used when a request carries neither a proxy header nor a socket address.
LOOPBACK = "127.0.0.1"


def client_key(x_forwarded_for: Column, remote_addr: Column) -> Column:
    """The client of a request.

    Every proxy is trusted, so the client is the leftmost entry of the
    ``X-Forwarded-For`` header, trimmed; a blank first entry falls through to
    the socket address, then to the loopback address. Addresses are kept as
    written.
    """
    first = unicode_trim(F.substring_index(x_forwarded_for, ",", 1))
    return F.coalesce(F.nullif(first, F.lit("")), remote_addr, F.lit(LOOPBACK))
