"""trendlens: Spark-native analytics over weekly top search terms by country and region.

The library cleans raw trend rows (dates, region names, aliases), audits their
quality, groups similar terms, builds a key-checked star schema, reconciles
region names with boundary (GeoJSON) features, and answers the questions a
trends dashboard asks: which terms most often ranked first in each country,
where a term was popular, and what stands out in a chosen region.

Every operator is a plain function from DataFrames to a DataFrame, so Catalyst
plans the whole job; the ``plans`` package wires operators into ready-made
jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
