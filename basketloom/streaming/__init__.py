"""Structured Streaming jobs over the transaction feed, requests and upstream candidate lists.

Jobs never drop late data, so results are independent of arrival order, batch boundaries and
restarts. The trade-off is that keyed state is never evicted, so each job keeps its state minimal.
The only exception is `expiry`, which drops very late rows so that it can evict state.
"""
