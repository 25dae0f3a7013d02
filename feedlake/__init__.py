"""feedlake: DataFrame jobs for captured exchange market-data feeds.

The package turns raw websocket captures into keyed topic records and
analyses both sides of that pipeline: frames as they arrived, the topic
log a consumer reads, consumer-group progress and the price ticks that
are published next to the feed.  Every job is a plain function over
DataFrames that runs on batch and, where it says so, streaming input.
"""

from feedlake.session import prepare_session, scratch_dir

__all__ = ["prepare_session", "scratch_dir"]
