"""Structured Streaming jobs whose results do not depend on arrival order, batching or restarts.

Rows can arrive weeks late, and some have timestamps years in the future. Those timestamps would
advance a watermark and cause valid rows to be dropped, while without a watermark Spark's state
store would retain every ID indefinitely. Each micro-batch is therefore merged into stored tables
instead. It is compared only with the stored rows for the periods and keys that it touches, and only
changed rows are written.
"""
