"""Batch replay of the mixed request queue, with the same result as sequential execution.

Any request can change the state a later one sees, but a cluster cannot process a queue row by
row. The replay therefore uses fixed-point iteration. It validates all requests at once against a
*history*: the state of roles, grants and owners at every queue position. Their effects produce a
new history, and this repeats until the history converges.

A request depends only on earlier ones, so each iteration finalizes at least one more request, and
the sequential history is the only fixed point. The iteration count is the length of the longest
chain of requests that change each other's outcomes, not the length of the queue. The most common
such chain, where new owners reassign objects in turn, is skipped by resolving it speculatively.
"""
