"""logwarden: security-log analytics on Spark.

Turns proxy, database and ICMP logs into typed tables, derives per-client
features (failed-login streaks, per-URL counters, trailing request counts),
detects attacks with rules and MLlib models, and labels alerts with attack
techniques, in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
