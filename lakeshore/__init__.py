"""lakeshore: a PySpark warehouse for CRM and ERP change feeds.

Raw change rows from two operational databases land in a bronze layer, are
cleaned and upserted into silver tables, and are modelled into a star schema
(gold) with type-2 customer history and declared data checks. Every job is a
function from DataFrames to a DataFrame; only :mod:`lakeshore.sources.tables`
and the streaming sinks touch storage.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
