"""strata: a layered sales warehouse and sales cube on Spark.

Raw CRM and ERP extracts land in a raw layer, are deduplicated, decoded and
repaired into a cleansed layer, and are joined into a published star of a
customer dimension, a product dimension and a sales fact.  Data-quality
checks run on every layer, and cube queries (totals, subtotals, slices and
drill-downs by any customer or product attribute) run on the star.

Every step is a DataFrame transform that Catalyst plans and Spark runs in
parallel; nothing is collected to the driver except small reports.
"""

__version__ = "0.1.0"
