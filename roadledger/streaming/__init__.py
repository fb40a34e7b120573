"""Structured Streaming jobs for telemetry.

Events are delivered at least once, can be days late, and must not be lost. A watermark would drop late events, and
streaming state would grow unbounded without one, so the jobs keep their state in the output store and read back
only the data that a micro-batch affects. Each micro-batch is committed as one store batch, and replaying it is
idempotent. ``live`` provides a watermarked variant for when low latency matters more than late events.
"""
