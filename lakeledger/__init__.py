"""lakeledger: a Spark-native retail-banking lakehouse.

Source extracts land in a bronze layer, are cleaned into silver by declarative
rules, checked for quality and referential integrity, and modelled into a gold
star schema with indicators; streams reuse the same operators.
"""

__version__ = "0.1.0"
