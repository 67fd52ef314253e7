"""tidepool: DataFrame operators and jobs for text statistics, follower and link graphs,
TCP flow logs and key-value command logs, written for Spark's optimizer and shuffle."""

__version__ = "0.1.0"
