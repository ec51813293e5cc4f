"""Models trained on postings using Spark aggregations and MLlib."""
