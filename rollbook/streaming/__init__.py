"""Structured Streaming jobs that update warehouse tables as input files arrive.

Late data is always accepted, so there are no watermarks, and results do not depend on arrival
order or micro-batch boundaries. Unbounded state is kept in the warehouse tables; Spark's state
store holds only state that is bounded by the number of users.
"""
