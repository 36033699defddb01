"""tidemart: a Spark-native batch ETL and reporting engine for marketplace order data.

The raw order, customer, product, seller, item, payment and review tables are loaded with
declared schemas, cleaned into keyed tables, widened with per-item measures, analysed with
window functions, modelled as a star schema and summarised in reports. Every stage is a
DataFrame plan that Spark distributes; see the README for the layout.
"""

__version__ = "0.1.0"
