"""DataFrame operators that handle data skew, where a single feed, station or trip holds much of the data."""
