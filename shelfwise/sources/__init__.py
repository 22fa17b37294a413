"""Reading raw feeds and writing curated tables."""

from shelfwise.sources.feeds import FEEDS, RawFeeds, feed_path, read_feed, read_feeds
from shelfwise.sources.sinks import read_table, shared_dir, write_table

__all__ = [
    "FEEDS",
    "RawFeeds",
    "feed_path",
    "read_feed",
    "read_feeds",
    "read_table",
    "shared_dir",
    "write_table",
]
