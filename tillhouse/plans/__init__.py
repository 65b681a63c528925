"""The retail model as DataFrame transformations: cleaning, star schema, pre-aggregations, reports and dashboard."""
