"""Structured Streaming jobs that process all data that has landed since their last run, and then stop.

Late rows must never be dropped, so a watermark could never evict anything from a state store. State is kept in
warehouse tables instead. Spark may replay a micro-batch after a restart, so every step here is
idempotent.
"""
