"""Structured Streaming jobs over the lookup and listing streams.

Streams land exactly once through Spark's file sink, whose commit log in the
output folder lets readers see each micro-batch's files once, even when a batch is
replayed after a failure. Repeated deliveries are removed by the ids seen, which are
state in the checkpoint without a watermark, so older runs count whenever they arrive.
Sessions and hourly counts are keyed state themselves, read straight from the checkpoint.
"""
