"""Reports over the typed business and review tables.

Reports read the tables as stored. Each business counts once, using its latest row; reviews are not
deduplicated; strings are compared exactly; and means ignore nulls. Reviews are aggregated per
business before joining to the listings, so a business with a third of all reviews causes no skew.
"""
