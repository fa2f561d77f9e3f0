"""General DataFrame operators of the feed: cleaning, versions, merging, reporting."""
