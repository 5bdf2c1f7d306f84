"""shelfwatch: marketplace price monitoring on Spark.

Landed catalog pages or a keyed listing feed become a deduplicated history of
product states; from it the package builds a staging relation, a price fact
with estimated sales, seller and price marts, data-quality reports and
analyses.  Every function takes and returns DataFrames; I/O lives in
``shelfwatch.sources`` (reads and writes) and ``shelfwatch.plans`` (jobs).
"""

__version__ = "0.1.0"
