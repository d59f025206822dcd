"""Structured Streaming jobs: offline splitter, online counter, model-log collector.

``flows`` holds the transforms (records in, published rows out); ``jobs``
starts them against file-backed or Kafka topics with checkpoints and runs the
whole dataflow.
"""

from wordmill.streaming.flows import model_log_entries, offline_tokens, online_promotions, topic_payloads

__all__ = ["model_log_entries", "offline_tokens", "online_promotions", "topic_payloads"]
