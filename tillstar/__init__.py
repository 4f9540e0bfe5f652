"""tillstar: retail loyalty analytics on Spark.

Purchases, members, merchants, outlets and coupon offers are joined into a
staging table, loaded into a star schema (five dimensions and a fact table),
checked against their table contracts, exported as JSON rows to an analytics
table, and reported on.  A second flow cleans a daily public case-count CSV
into a document collection and an analytics table.  Everything is expressed
with the DataFrame API so that Catalyst plans it and it runs on any cluster.
"""

__all__ = ["session", "schemas"]
