"""Structured Streaming jobs over the live feed.

Reports can arrive days late or with incorrect timestamps, and none may be dropped, so no job uses a watermark.
Results are independent of arrival order and micro-batch boundaries, except for the online factor model.
"""
