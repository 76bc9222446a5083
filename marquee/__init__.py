"""marquee: a Spark-native movie-analytics warehouse.

Raw catalogue, rating and monthly price-index data become a checked star
schema: cleaning and deduplication, genre expansion, rating aggregation,
period-over-period change, k-means segmentation with ordered labels,
dimension merges with stable surrogate keys, repeatable batch loads,
data-quality checks with an audit log, and dashboard reports.

Subpackages:

* ``functions``  - column expressions (date parsing, floors, ROI, labels, decimals)
* ``sources``    - readers and writers (Parquet, CSV, price-index payloads, JDBC)
* ``operators``  - DataFrame-to-DataFrame building blocks
* ``plans``      - the daily transform, the warehouse load and the named jobs
* ``streaming``  - Structured Streaming versions of the rating and catalogue feeds
"""

__version__ = "0.1.0"
